WITH ballots AS (
    SELECT
        listing_distances.id,
        neighbourhood AS choice,
        row_number() OVER (PARTITION BY listing_distances.id ORDER BY distance_m, other_id) AS place
    FROM listing_distances JOIN listings ON listings.id = other_id
    WHERE neighbourhood NOT IN ('', 'Unknown')
    QUALIFY place <= 5
), winners AS (
    SELECT id, choice, sum(count(*)) OVER (PARTITION BY id) AS voters, count(*) AS votes
    FROM ballots
    GROUP BY id, choice
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, min(place)) = 1
)
SELECT
    id,
    coalesce(choice, 'Unknown') AS inferred_neighbourhood,
    coalesce(voters, 0)::INT AS voters,
    coalesce(votes, 0)::INT AS votes
FROM listings LEFT JOIN winners USING (id)
WHERE neighbourhood IS NULL
