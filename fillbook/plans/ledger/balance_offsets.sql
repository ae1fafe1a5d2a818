-- uses: load_fills, load_balances
WITH traded AS (
    SELECT account_id, coin, count(*) AS fill_count, sum(quantity) AS net FROM load_fills GROUP BY ALL
)
SELECT account_id, coin, fill_count IS NOT NULL AS has_fills, wallet_count IS NOT NULL AS has_wallet,
       coalesce(b.balance, 0) AS balance, coalesce(net, 0) AS net_quantity,
       coalesce(b.balance, 0) - coalesce(net, 0) AS unexplained
FROM traded FULL JOIN (SELECT *, currency AS coin FROM load_balances) b USING (account_id, coin)
