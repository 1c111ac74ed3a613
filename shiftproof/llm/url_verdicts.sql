WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        lower(regexp_extract(coalesce(url, ''), '://([^#]*)', 1)) AS address
    FROM pages
), sites(action, site, start) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), patterns AS (
    SELECT true AS on_host, '^' || unnest(string_split(
        'adult ads adserver bets betting casino pills poker porn spam viagra xxx', ' ')) || '^'
        AS pattern
    UNION ALL
    SELECT false, unnest(string_split(
        '/wp-login.php /wp-admin/ /cart/*checkout^ ^add-to-cart= ^phpsessid= /*.exe^', ' '))
), by_site AS (
    SELECT page_id, site || start AS rule, action
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || start) DESC) = 1
), by_pattern AS (
    SELECT page_id, pattern
    FROM parts JOIN patterns ON regexp_matches(
        CASE WHEN on_host THEN host ELSE address END,
        replace(replace(replace(pattern, '.', '\.'), '*', '.*'), '^', '(\A|[^a-z0-9]|\z)'))
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, pattern DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(action, CASE WHEN pattern IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
    CASE WHEN rule IS NULL THEN pattern END AS pattern
FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
