SELECT DISTINCT ON (customer_id)
    customer_id AS customerId, shard AS mccId, customer_descriptive_name AS accountName,
    customer_currency_code AS currencyCode
FROM ad_accounts
ORDER BY ingest_date DESC, shard
