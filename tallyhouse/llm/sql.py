"""DuckDB reference queries for tests, covering the corpus queries that can be fully expressed in SQL."""

URL_VERDICTS = """
    WITH rules(domain, prefix, ruling) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
            ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    ), places AS (
        SELECT row_number() OVER () AS page, page_id,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
            translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(ruling, 'allow') AS verdict
    FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1"""
