-- The catalogue export, which reads the same from one file as from many.
FROM $csv_scan_books
