WITH sites (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT parts.*, sites.host || sites.path AS rule, sites.verdict AS site_verdict, CASE
        WHEN sites.verdict IS NOT NULL THEN NULL
        WHEN parts.host LIKE '%adult-%' THEN '*adult-*'
        WHEN parts.host LIKE '%casino%' THEN '*casino*'
        WHEN parts.host LIKE '%-bets.%' THEN '*-bets.*'
        WHEN parts.host LIKE '%-pills.%' THEN '*-pills.*'
        WHEN parts.host LIKE '%spam-%' THEN '*spam-*'
        WHEN parts.host LIKE 'ads-%' THEN 'ads-*'
        WHEN parts.host LIKE '%.ads-%' THEN '*.ads-*'
        WHEN parts.path LIKE '/%.exe' THEN '*/*.exe'
        WHEN parts.path LIKE '/%.zip' THEN '*/*.zip'
        WHEN parts.path LIKE '/wp-admin/%' THEN '*/wp-admin/*'
    END AS blocked_by
    FROM parts LEFT JOIN sites
        ON ends_with('.' || parts.host, '.' || sites.host) AND starts_with(parts.path, sites.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT
    page_id, host, path, rule,
    coalesce(site_verdict, if(blocked_by IS NULL, 'allow', 'block')) AS verdict,
    blocked_by
FROM judged
