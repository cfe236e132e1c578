WITH RECURSIVE series AS MATERIALIZED (
    SELECT province, model, local_ts, predicted, observed,
        row_number() OVER (PARTITION BY province, model ORDER BY local_ts) AS turn
    FROM served_pairs WHERE variable = 'temperature_2m'
), tracked AS (
    SELECT *, 0::DOUBLE AS estimate FROM series WHERE turn = 1
    UNION ALL
    SELECT s.*, 0.9 * estimate + 0.1 * (t.predicted - t.observed)
    FROM tracked t JOIN series s
        ON s.province = t.province AND s.model = t.model AND s.turn = t.turn + 1
)
SELECT * EXCLUDE (turn, estimate), if(abs(estimate) <= 1e-9, 0, estimate) AS bias,
    predicted - bias AS corrected
FROM tracked
