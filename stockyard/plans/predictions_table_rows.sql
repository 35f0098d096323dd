-- Stored predictions with the first rule of the keyed table that each breaks.
WITH c AS (
  SELECT *, CASE
    WHEN stock_symbol IS NULL OR predicted_year IS NULL OR predicted_annual_cumulative_return IS NULL THEN 'missing_value'
    WHEN length(stock_symbol) > 10 THEN 'symbol_too_long'
    WHEN NOT isfinite(predicted_annual_cumulative_return) THEN 'not_finite' END AS own
  FROM stored_predictions
)
SELECT id, batch, stock_symbol, year, predicted_year, predicted_annual_cumulative_return,
       coalesce(own, CASE WHEN id < max(id) FILTER (own IS NULL) OVER (PARTITION BY batch, stock_symbol, year)
                          THEN 'duplicate_key' END) AS violation
FROM c
