-- Block files with their sizes and modification times.
SELECT path, length, timezone('UTC', modification_time) AS modification_time FROM block_files
