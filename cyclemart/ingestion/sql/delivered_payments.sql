-- uses: typed_payments
SELECT *, (SELECT min(file_date) FROM ingestion_log l WHERE l.gcs_uri = p.gcs_uri) AS delivery_date FROM typed_payments p
