-- uses: latest_payment_versions, hub_provider
SELECT provider_id, count(*) AS payments_count, coalesce(sum(total_amount), 0) AS revenue_total,
    min(ldts) AS first_ldts, max(ldts) AS last_ldts
FROM latest_payment_versions ANTI JOIN hub_provider USING (provider_id)
GROUP BY provider_id
