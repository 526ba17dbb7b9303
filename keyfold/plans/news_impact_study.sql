-- Trading of a headline's industry in the half hour before it and the half hour after.
WITH t AS (SELECT industry, shares, epoch_us(coalesce(transaction_ts, record_ts)) AS t FROM trades),
f AS (
    SELECT n.seq, n.industry, n.news_ts, count(*) FILTER (t < epoch_us(news_ts)) AS trades_before,
           count(*) FILTER (t >= epoch_us(news_ts)) AS trades_after,
           CAST(coalesce(sum(shares) FILTER (t < epoch_us(news_ts)), 0) AS BIGINT) AS shares_before,
           CAST(coalesce(sum(shares) FILTER (t >= epoch_us(news_ts)), 0) AS BIGINT) AS shares_after
    FROM industry_news n LEFT JOIN t ON t.industry = n.industry
         AND t >= epoch_us(news_ts) - 1800000000 AND t < epoch_us(news_ts) + 1800000000
    WHERE headline IS NOT NULL GROUP BY ALL)
SELECT *, (shares_after / nullif(shares_before, 0) - 1) * 100 AS change_pct FROM f
