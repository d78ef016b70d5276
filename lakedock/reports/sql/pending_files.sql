SELECT delivery_id, source, file_name, arrived_at
FROM deliveries ANTI JOIN archived_files USING (source, file_name)
