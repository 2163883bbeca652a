WITH RECURSIVE labels AS (
    SELECT
        venue, sum(played)::BIGINT AS matches,
        regexp_replace(lower(split_part(venue, ',', 1)), '[^\pL\p{Nd}]', '', 'g') AS stem
    FROM (
        SELECT venue, 1 AS played FROM raw_matches
        UNION ALL
        SELECT unnest([raw_name, standard_name]), 0 FROM venue_aliases
    )
    GROUP BY venue
), links(here, there) AS (
    SELECT raw_name, standard_name FROM venue_aliases
    UNION SELECT standard_name, raw_name FROM venue_aliases
    UNION SELECT a.venue, b.venue FROM labels a JOIN labels b USING (stem) WHERE stem <> ''
), reach(venue, reached) AS (
    SELECT venue, venue FROM labels
    UNION
    SELECT venue, there FROM reach JOIN links ON here = reached
)
SELECT
    own.venue, min(other.venue) AS venue_group, count(*) AS group_size, own.matches,
    sum(other.matches)::BIGINT AS group_matches
FROM labels own JOIN reach USING (venue) JOIN labels other ON other.venue = reached
GROUP BY own.venue, own.matches
