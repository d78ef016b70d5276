SELECT nullif(COLUMNS(* EXCLUDE (delivered_at)), '') FROM catalog_rows
