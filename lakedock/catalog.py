"""Shared constants for the product-catalog lake: columns, keys, file names, zones and statuses."""

# The standard header of a catalog file, in order. All columns are strings.
CATALOG_COLUMNS = ("product_id", "name", "brand", "category", "size", "price", "image")

# A delivery is a single file from a source. Product ids are scoped to their source.
DELIVERY_KEY = ("source", "file_name")
PRODUCT_KEY = ("source", "product_id")

# An attempt is one run's processing of one delivery.
ATTEMPT_KEY = ("run_id", *DELIVERY_KEY)

# Raw zone schema: delivery metadata followed by the unmodified catalog columns.
RAW_COLUMNS = (*DELIVERY_KEY, "delivered_at", *CATALOG_COLUMNS)

# Export schema for downstream consumers: the delivery key followed by the catalog columns.
EXPORT_COLUMNS = (*DELIVERY_KEY, *CATALOG_COLUMNS)

# The file name for single-file ingestion, and the glob pattern for timestamped files.
CATALOG_FILE = "product_catalog.csv"
CATALOG_PATTERN = "product_catalog_*.csv"

# The zones for all unmodified input rows and for quarantined deliveries.
RAW = "raw"
QUARANTINE = "quarantine"

# The two outputs of the validation split.
VALID = "valid"
INVALID = "invalid"

# Ingestion stages in execution order, and the possible stage outcomes.
STAGES = ("guard", RAW, VALID, INVALID, "archive")
OK = "ok"
SKIPPED = "skipped"
FAILED = "failed"

# Failure reason prefix for files that cannot be read completely.
UNREADABLE = "unreadable: "
