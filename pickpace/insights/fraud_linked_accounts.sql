-- Each account with the lowest account that it can reach through shared addresses.
-- uses: latest_orders, latest_consignments
WITH RECURSIVE placed AS (
    SELECT * FROM latest_orders WHERE p_user IS NOT NULL AND p_originalversion IS NULL
), uses AS (
    SELECT DISTINCT p_user, p_shippingaddress FROM placed JOIN latest_consignments ON p_order = placed.pk
), reach(p_user, reached) AS (
    SELECT p_user, p_user FROM placed
    UNION
    SELECT reach.p_user, there.p_user
    FROM reach
    JOIN uses AS here ON here.p_user = reached
    JOIN uses AS there USING (p_shippingaddress)
)
SELECT DISTINCT p_user, group_id,
    count(DISTINCT p_user) OVER members AS group_accounts,
    count(*) OVER members AS group_orders,
    count(*) FILTER (p_fraudulent = 1) OVER members AS group_fraud_orders
FROM placed
JOIN (SELECT p_user, min(reached) AS group_id FROM reach GROUP BY ALL) USING (p_user)
WINDOW members AS (PARTITION BY group_id)
