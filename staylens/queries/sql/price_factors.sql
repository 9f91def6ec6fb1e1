SELECT col_b AS factor, r
FROM correlation_matrix
WHERE col_a = 'price' AND col_b <> 'price' AND abs(r) > 0.1
