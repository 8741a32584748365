-- The book of each ticker, advanced one trade day at a time.
WITH RECURSIVE days AS (
    SELECT ticker, date_id, row_number() OVER (PARTITION BY ticker ORDER BY date_id) AS step,
           sum(greatest(amount, 0)) AS bought, sum(greatest(amount, 0) * trade_price) AS paid,
           sum(greatest(-amount, 0)) AS sold, sum(-amount * trade_price) FILTER (amount < 0) / sold AS sale_price
    FROM booked_trades
    WHERE date_id BETWEEN 20000101 AND 20251231
    GROUP BY ticker, date_id
), book AS (
    SELECT DISTINCT ticker, 0::BIGINT AS date_id, 0::BIGINT AS step,
           0::DOUBLE AS units, 0::DOUBLE AS book_cost, 0::DOUBLE AS gain
    FROM days
    UNION ALL
    SELECT ticker, date_id, step, if(remaining > 1e-9, remaining, 0), if(remaining > 1e-9, owed - released, 0),
           coalesce(removed * sale_price - released, 0)
    FROM (
        SELECT days.*, units + bought AS held, book_cost + paid AS owed, least(sold, held) AS removed,
               held - removed AS remaining, if(held > 0, owed * removed / held, 0) AS released
        FROM book JOIN days ON days.ticker = book.ticker AND days.step = book.step + 1
    )
)
SELECT ticker, date_id, units AS units_held, book_cost / nullif(units, 0) AS average_cost, gain AS realised_gain
FROM book
WHERE step > 0
