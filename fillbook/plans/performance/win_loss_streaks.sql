-- uses: closed_trades
WITH placed AS (
    SELECT account_id,
           CASE WHEN pnl > 1e-6 THEN 'win' WHEN pnl < -1e-6 THEN 'loss' ELSE 'flat' END AS outcome,
           row_number() OVER (
               PARTITION BY account_id ORDER BY close_time, open_time, coin, trade_no
           ) AS place
    FROM closed_trades
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY account_id, outcome ORDER BY place) AS island
    FROM placed
), streaks AS (
    SELECT account_id, outcome, island, count(*) AS trades, max(place) AS ends FROM islands GROUP BY ALL
)
SELECT account_id,
       coalesce(max(trades) FILTER (outcome = 'win'), 0) AS longest_wins,
       coalesce(max(trades) FILTER (outcome = 'loss'), 0) AS longest_losses,
       count(*) AS streak_count,
       arg_max(outcome, ends) AS last_outcome, arg_max(trades, ends) AS last_length
FROM streaks
GROUP BY account_id
