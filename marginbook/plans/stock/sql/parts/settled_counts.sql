-- For each counted day of chosen_entries, its lowest or highest entry, whichever fits its neighbours.
WITH ranges AS (
    SELECT article, ahead, min(stock) AS low, max(stock) AS high
    FROM chosen_entries WHERE stock IS NOT NULL GROUP BY ALL
), choices AS (
    SELECT *, coalesce((
        SELECT other.low FROM ranges AS other
        WHERE other.article = own.article AND other.low = other.high
        ORDER BY other.ahead > own.ahead, abs(other.ahead - own.ahead) LIMIT 1
    ) * 2 < low + high, false) AS takes_low
    FROM ranges AS own
)
SELECT article, plan_date, ahead, stock, stock_ff, stock_wb_transit, low != high AS disputed
FROM chosen_entries JOIN choices USING (article, ahead) WHERE stock IS NOT NULL
QUALIFY if(takes_low, 1, count(*) OVER (PARTITION BY article, ahead)) = row_number() OVER (
    PARTITION BY article, ahead ORDER BY stock, stock_ff NULLS FIRST, stock_wb_transit NULLS FIRST)
