-- An expression: total / weight to two places, halves away from zero, in integer arithmetic.
sign(total) * sign(weight) * (
    (200 * (abs(total) * 1000000000)::HUGEINT + abs(weight)::HUGEINT * 1000000000)
    // nullif(abs(weight)::HUGEINT * 2000000000, 0)
)::DOUBLE / 100
