WITH lines AS (
  SELECT event_id, source_timestamp, TRY_CAST(a->>'OrderID' AS INTEGER) AS order_id, TRY_CAST(a->>'ProductID' AS INTEGER) AS product_id,
         TRY_CAST(a->>'UnitPrice' AS DECIMAL(19,4)) AS unit_price, TRY_CAST(a->>'Quantity' AS SMALLINT) AS quantity
  FROM (SELECT *, CASE WHEN json_valid(after_data) THEN after_data::JSON END AS a
        FROM change_log WHERE source_table = 'Order Details' AND operation = 'c' AND after_data IS NOT NULL)
), prices AS (
  SELECT product_id, source_timestamp, CASE WHEN NOT gone THEN TRY_CAST(a->>'UnitPrice' AS DECIMAL(19,4)) END AS list_price
  FROM {_product_moments}
)
SELECT l.event_id, l.order_id, l.product_id, l.unit_price, p.list_price,
       CAST((p.list_price - l.unit_price) * l.quantity AS DECIMAL(38,4)) AS undercharged
FROM lines l ASOF LEFT JOIN prices p ON l.product_id = p.product_id AND l.source_timestamp >= p.source_timestamp
