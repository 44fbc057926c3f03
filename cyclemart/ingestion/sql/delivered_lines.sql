-- uses: described_exports
-- Every line of every delivery after the header, split into fields. A file without such lines has one null line.
WITH files AS (
    SELECT source_path, file_type, was_loaded,
        [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$') IF line <> ''] AS lines,
        CASE file_type
            WHEN 'payments' THEN 'payment_id,order_id,created_at,updated_at,payment_date,posting_date,copay_amount,'
                || 'insurance_amount,total_amount,cost_amount,profit_amount,payer_type,provider_id,payment_method,'
                || 'status,is_refund,payer_id'
            ELSE 'provider_id,npi,first_name,last_name,city,state,phone,email,is_active,created_at,updated_at'
        END AS header
    FROM described_exports WHERE file_type IS NOT NULL
),
split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS parts
    FROM (SELECT * EXCLUDE (lines), coalesce(lines[1] = header, true) AS has_header, unnest(list_append(lines[2:], NULL)) AS line FROM files)
)
SELECT source_path, file_type, was_loaded, has_header,
    array_to_string(parts, ',') = line AND len(parts) = len(string_split(header, ',')) AS is_accepted,
    [nullif(CASE WHEN part[1] = '"' THEN replace(part[2:-2], '""', '"') ELSE part END, '') FOR part IN parts] AS fields
FROM split
