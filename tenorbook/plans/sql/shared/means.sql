-- The rows of "sums" with the mean of their "total" over "n", rounded half to even to cents.
divided AS (
    SELECT *, abs(total * 100)::HUGEINT AS cents, cents // nullif(n, 0) AS whole, 2 * (cents - whole * n) AS twice_rest
    FROM sums
),
means AS (
    SELECT * EXCLUDE (cents, whole, twice_rest),
           (sign(total) * (whole + (twice_rest > n OR twice_rest = n AND whole % 2 = 1)::INT))::DECIMAL(35, 0) * 0.01
               AS mean
    FROM divided
)
