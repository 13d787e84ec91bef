-- Every combination of a priced line with the order, entry, consignment, store path and codes that go with it.
-- uses: order_line_results, live_orders, live_entries, live_consignments, live_codes, live_store_paths, fiscal_days
SELECT fy_pw, activity_ts, cancel_ts, state, state_abv, store_no, p_fraudulent, p_deliverymode,
    c.p_code AS con_no, kind.code AS ofc_type, stage.code AS status, reason.code AS reject_reason,
    e.p_quantity AS assigned,
    e.p_shippedquantity AS completed,
    coalesce(completed, 0) * (adj_item_base_price - discount_per_item) * 10 / 11 AS net_sales
FROM order_line_results
JOIN live_orders AS o ON o.pk = ord_pk
JOIN live_entries AS e ON e.p_orderentry = oren_pk
JOIN live_consignments AS c ON c.pk = e.p_consignment AND c.p_order = ord_pk
JOIN live_store_paths USING (p_warehouse)
JOIN live_codes AS stage ON stage.pk = p_status
LEFT JOIN enumerationvalues AS kind ON kind.pk = p_ofcorderdeliverytype
LEFT JOIN enumerationvalues AS reason ON reason.pk = p_rejectreason
LEFT JOIN fiscal_days ON calendar_date = packed_ts::DATE
