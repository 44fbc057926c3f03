-- uses: hub_payment, link_payment_order, link_payment_provider
-- uses: sat_payment_financials, sat_payment_context, sat_payment_technical
SELECT payment_id,
    (SELECT count(*) FROM link_payment_order t WHERE t.payment_id = h.payment_id) AS order_links,
    (SELECT count(*) FROM link_payment_provider t WHERE t.payment_id = h.payment_id) AS provider_links,
    (SELECT count(*) FROM sat_payment_financials t WHERE t.payment_id = h.payment_id) AS financial_versions,
    (SELECT count(*) FROM sat_payment_context t WHERE t.payment_id = h.payment_id) AS context_versions,
    (SELECT count(*) FROM sat_payment_technical t WHERE t.payment_id = h.payment_id) AS technical_versions
FROM hub_payment h
