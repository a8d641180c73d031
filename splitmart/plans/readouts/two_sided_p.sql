-- The two-sided normal tail of the enclosing row's z_score, by Simpson's rule on the density.
SELECT if(area < 1e-12, 0, area)
FROM (
    SELECT sum(if(step IN (0, 8000), 1, 2 + 2 * (step % 2))
               * exp(-pow(abs(z_score) + step / 1000, 2) / 2)) * sqrt(2 / pi()) / 3000 AS area
    FROM range(8001) AS steps(step)
)
