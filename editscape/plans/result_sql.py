"""DuckDB SQL stating what some queries return, over the raw input tables.

Each statement reads the raw tables (``dump_pages``, ``dump_revisions``,
``wiki_catalog``) as views of the same names and states a query's result
independently of the Spark plan: plain window functions for document order,
plain ``GROUP BY`` for the rollups.  The test suite compares the Spark result
of each query with its statement.  Queries whose result SQL cannot state
simply (IP lookup, geometry, dump parsing, stored sizes, sketches) are tested
against brute-force models instead.
"""

#: Distinct pages and revisions, and the history relation in document order.
HISTORY_CTE = """
pages AS (
  SELECT wiki, page_id, any_value(ns) AS ns, any_value(title) AS title, any_value(redirect) AS redirect
  FROM dump_pages GROUP BY wiki, page_id),
revs AS (
  SELECT wiki, rev_id, any_value(page_id) AS page_id, any_value(seq) AS seq, any_value(rev_timestamp) AS ts,
         any_value(contributor) AS c, any_value(sha1) AS sha1
  FROM dump_revisions GROUP BY wiki, rev_id),
history AS (
  SELECT r.wiki, p.ns, r.page_id AS page, r.seq, r.rev_id AS revision, r.c.id AS contributor, r.c.ip AS ip,
         CASE WHEN regexp_full_match(r.ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
              THEN try_strptime(r.ts, '%Y-%m-%dT%H:%M:%SZ') END AS "timestamp",
         nullif(r.sha1, '') AS sha1
  FROM revs r JOIN pages p USING (wiki, page_id)),
page_stats AS (
  SELECT wiki, ns, page, min("timestamp") AS created_at, count(*) AS num_revisions
  FROM history GROUP BY wiki, ns, page)
"""

#: Editors, revert events, mutual pairs and page scores, per the controversy definition.
CONTROVERSY_CTE = """
ident AS (
  SELECT wiki, page, seq, revision, coalesce(CAST(contributor AS VARCHAR), ip, '') AS editor, sha1 FROM history),
keyed AS (
  SELECT *, lag(sha1) OVER (PARTITION BY wiki, page ORDER BY seq) AS k FROM ident),
matched AS (
  SELECT wiki, page, seq, revision, editor AS reverter,
         lag(editor) OVER w AS reverted, lag(seq) OVER w AS reverted_seq
  FROM keyed WHERE k IS NOT NULL
  WINDOW w AS (PARTITION BY wiki, page, k ORDER BY seq)),
events AS (SELECT * FROM matched WHERE reverted_seq IS NOT NULL),
edit_counts AS (SELECT wiki, page, editor, count(*) AS edits FROM ident GROUP BY wiki, page, editor),
pair_counts AS (SELECT wiki, page, reverter, reverted, count(*) AS n FROM events GROUP BY ALL),
both_ways AS (
  SELECT wiki, page, least(reverter, reverted) AS a, greatest(reverter, reverted) AS b, sum(n) AS n
  FROM pair_counts WHERE reverter <> reverted GROUP BY ALL HAVING count(*) = 2),
mutual AS (
  SELECT m.wiki, m.page, m.a, m.b, CAST(m.n AS BIGINT) AS n, least(ea.edits, eb.edits) AS w
  FROM both_ways m
  JOIN edit_counts ea ON ea.wiki = m.wiki AND ea.page = m.page AND ea.editor = m.a
  JOIN edit_counts eb ON eb.wiki = m.wiki AND eb.page = m.page AND eb.editor = m.b),
mutual_users AS (
  SELECT wiki, page, count(DISTINCT e) AS num_users
  FROM (SELECT wiki, page, a AS e FROM mutual UNION ALL SELECT wiki, page, b FROM mutual) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY wiki, page ORDER BY n DESC, w DESC, a, b) AS rk FROM mutual),
weighted AS (
  SELECT wiki, page, coalesce(sum(CASE WHEN rk > 1 THEN n * w END), 0) AS s FROM ranked GROUP BY ALL),
scores AS (
  SELECT p.wiki, p.ns, p.page_id AS page,
         CAST(coalesce(u.num_users * wt.s, 0) AS BIGINT) AS controversy_score
  FROM pages p
  LEFT JOIN weighted wt ON wt.wiki = p.wiki AND wt.page = p.page_id
  LEFT JOIN mutual_users u ON u.wiki = p.wiki AND u.page = p.page_id)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


_H = _with(HISTORY_CTE)
_C = _with(HISTORY_CTE, CONTROVERSY_CTE)

RESULT_SQL: dict[str, str] = {
    "revision_history": _H + "SELECT * FROM history",
    "revision_time": """
SELECT wiki, rev_id, ts AS "timestamp", CAST(year(ts) AS INTEGER) AS year FROM (
  SELECT wiki, rev_id, CASE WHEN regexp_full_match(any_value(rev_timestamp), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
         THEN try_strptime(any_value(rev_timestamp), '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM dump_revisions GROUP BY wiki, rev_id)""",
    "page_stats": _H + "SELECT * FROM page_stats",
    "wiki_page_counts": _H
    + "SELECT wiki, count(*) AS num_pages, count(*) FILTER (WHERE ns = 0) AS num_articles FROM page_stats GROUP BY wiki",
    "page_years": _H
    + """, last AS (SELECT max(year(created_at)) AS y FROM page_stats)
SELECT CAST(g.year AS INTEGER) AS year, s.wiki, s.page, g.year = year(s.created_at) AS is_first_year
FROM page_stats s, last, LATERAL (SELECT unnest(range(year(s.created_at), last.y + 1)) AS year) g""",
    "wiki_year_new_pages": _H
    + """, last AS (SELECT max(year(created_at)) AS y FROM page_stats),
py AS (
  SELECT g.year, s.wiki, s.page, s.ns, g.year = year(s.created_at) AS first
  FROM page_stats s, last, LATERAL (SELECT unnest(range(year(s.created_at), last.y + 1)) AS year) g)
SELECT wiki, CAST(year AS INTEGER) AS year, count(*) FILTER (WHERE first) AS new_pages, count(*) AS existing_pages,
       count(*) FILTER (WHERE first AND ns = 0) AS new_articles
FROM py GROUP BY wiki, year""",
    "wiki_year_edits": _H
    + """SELECT wiki, CAST(year("timestamp") AS INTEGER) AS year, count(*) AS revisions,
       count(*) FILTER (WHERE ns = 0) AS article_revisions, count(*) FILTER (WHERE contributor IS NULL) AS anon_revisions,
       count(DISTINCT contributor) AS registered_editors, count(DISTINCT page) AS pages_edited
FROM history GROUP BY ALL""",
    "wiki_namespace_stats": _H
    + """, per_page AS (SELECT wiki, page, count(*) AS n, count(*) FILTER (WHERE contributor IS NULL) AS anon_n FROM history GROUP BY ALL)
SELECT p.wiki, p.ns, count(*) AS pages, count(p.redirect) AS redirects, count(*) FILTER (WHERE pp.n IS NULL) AS empty_pages,
       CAST(coalesce(sum(pp.n), 0) AS BIGINT) AS revisions, CAST(coalesce(sum(pp.anon_n), 0) AS BIGINT) AS anon_revisions,
       CASE WHEN coalesce(sum(pp.n), 0) = 0 THEN NULL ELSE sum(pp.anon_n) / sum(pp.n) END AS anon_share
FROM pages p LEFT JOIN per_page pp ON pp.wiki = p.wiki AND pp.page = p.page_id GROUP BY p.wiki, p.ns""",
    "wiki_list": """
SELECT CAST(row_number() OVER (ORDER BY wiki) AS INTEGER) AS position, wiki
FROM (SELECT DISTINCT wiki FROM dump_pages WHERE wiki LIKE '%wiki')""",
    "article_reg_edits": _H
    + """SELECT wiki, page, contributor, count(*) AS num_revisions FROM history
WHERE ns = 0 AND contributor IS NOT NULL GROUP BY ALL""",
    "editor_identity": _C + "SELECT wiki, page, seq, revision, editor FROM ident",
    "editor_edit_counts": _C + "SELECT * FROM edit_counts",
    "revert_events": _C + "SELECT * FROM events",
    "revert_pair_counts": _C + "SELECT * FROM pair_counts",
    "mutual_revert_pairs": _C + "SELECT * FROM mutual",
    "mutual_reverter_count": _C + "SELECT * FROM mutual_users",
    "page_controversy": _C + "SELECT * FROM scores",
    "wiki_controversy_counts": _C
    + """SELECT wiki, count(*) AS num_controv_articles FROM scores
WHERE ns = 0 AND controversy_score >= 1000 GROUP BY wiki""",
    "top_controversial_articles": _C
    + """, ranked_scores AS (
  SELECT wiki, page, controversy_score, rank() OVER (PARTITION BY wiki ORDER BY controversy_score DESC) AS rnk
  FROM scores WHERE ns = 0 AND controversy_score > 0)
SELECT r.wiki, CAST(r.rnk AS INTEGER) AS rank, r.page, p.title, r.controversy_score, s.num_revisions
FROM ranked_scores r JOIN pages p ON p.wiki = r.wiki AND p.page_id = r.page
LEFT JOIN page_stats s ON s.wiki = r.wiki AND s.page = r.page
WHERE r.rnk <= 10""",
    "wiki_revert_rates": _C
    + """, rv AS (SELECT wiki, count(*) AS revisions FROM history GROUP BY wiki),
rt AS (SELECT wiki, count(*) AS reverts FROM events GROUP BY wiki),
am AS (SELECT m.wiki, count(DISTINCT m.page) AS articles_with_mutual FROM mutual m
       JOIN pages p ON p.wiki = m.wiki AND p.page_id = m.page WHERE p.ns = 0 GROUP BY m.wiki)
SELECT rv.wiki, rv.revisions, coalesce(rt.reverts, 0) AS reverts,
       coalesce(rt.reverts, 0) / rv.revisions AS revert_share, coalesce(am.articles_with_mutual, 0) AS articles_with_mutual
FROM rv LEFT JOIN rt USING (wiki) LEFT JOIN am USING (wiki)""",
    "wiki_catalog_scan": """
WITH cat AS (
  SELECT regexp_replace(code || 'wiki', '[^A-Za-z0-9]', '_', 'g') AS wiki, code, language, language_local,
         TRY_CAST(replace(articles, ',', '') AS BIGINT) AS articles, TRY_CAST(replace(total, ',', '') AS BIGINT) AS total,
         TRY_CAST(replace(edits, ',', '') AS BIGINT) AS edits, TRY_CAST(replace(admins, ',', '') AS BIGINT) AS admins,
         TRY_CAST(replace(users, ',', '') AS BIGINT) AS users, TRY_CAST(replace(active_users, ',', '') AS BIGINT) AS active_users,
         TRY_CAST(replace(images, ',', '') AS BIGINT) AS images, TRY_CAST(replace(depth, ',', '') AS DOUBLE) AS depth
  FROM (SELECT DISTINCT * FROM wiki_catalog))
SELECT CAST(row_number() OVER (ORDER BY articles DESC NULLS LAST, code) AS INTEGER) AS rank, *
FROM cat WHERE wiki IN (SELECT wiki FROM dump_pages)""",
    "catalog_vs_loaded": """
WITH cat AS (
  SELECT DISTINCT regexp_replace(code || 'wiki', '[^A-Za-z0-9]', '_', 'g') AS wiki, code,
         TRY_CAST(replace(edits, ',', '') AS BIGINT) AS catalog_edits FROM wiki_catalog),
pc AS (SELECT wiki, count(DISTINCT page_id) AS pages FROM dump_pages GROUP BY wiki),
rc AS (SELECT wiki, count(DISTINCT rev_id) AS revisions FROM dump_revisions GROUP BY wiki),
names AS (SELECT wiki FROM cat UNION SELECT wiki FROM pc UNION SELECT wiki FROM rc)
SELECT n.wiki, cat.code, cat.code IS NOT NULL AS listed, coalesce(pc.pages, 0) > 0 AS loaded,
       coalesce(pc.pages, 0) AS pages, coalesce(rc.revisions, 0) AS revisions, cat.catalog_edits
FROM names n LEFT JOIN cat USING (wiki) LEFT JOIN pc USING (wiki) LEFT JOIN rc USING (wiki)""",
}

_V4 = r"((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_MAPPED = "0" * 80 + "1" * 16


def _address_bits_ctes(name: str, source: str, text: str, map_ipv4: bool) -> str:
    """CTEs ``<name>_bits`` (all source columns, family, bits) parsing address text in DuckDB."""
    mapped_family = f"WHEN starts_with(b6, '{_MAPPED}') THEN 4" if map_ipv4 else ""
    mapped_bits = f"WHEN starts_with(b6, '{_MAPPED}') THEN substring(b6, 97, 32)" if map_ipv4 else ""
    return f"""
{name}_1 AS (
  SELECT *, regexp_full_match({text}, '{_V4}') AS is4, lower({text}) AS s,
         string_split(regexp_extract(lower({text}), '([^:]*)$', 1), '.') AS t
  FROM {source}),
{name}_2 AS (
  SELECT *, CASE WHEN is4 THEN NULL WHEN NOT contains(s, '.') THEN s
                 WHEN regexp_full_match(s, '[0-9a-f:]*:{_V4}')
                 THEN regexp_replace(s, '[^:]*$', '') || printf('%x', TRY_CAST(t[1] AS INT) * 256 + TRY_CAST(t[2] AS INT))
                      || ':' || printf('%x', TRY_CAST(t[3] AS INT) * 256 + TRY_CAST(t[4] AS INT)) END AS s6
  FROM {name}_1),
{name}_3 AS (
  SELECT *, string_split(s6, '::') AS h FROM {name}_2),
{name}_4 AS (
  SELECT *, CASE WHEN h[1] = '' THEN []::VARCHAR[] ELSE string_split(h[1], ':') END AS l,
            CASE WHEN len(h) = 2 AND h[2] <> '' THEN string_split(h[2], ':') ELSE []::VARCHAR[] END AS r
  FROM {name}_3),
{name}_5 AS (
  SELECT *, CASE WHEN s6 IS NULL THEN NULL WHEN len(h) = 1 THEN string_split(s6, ':')
                 WHEN len(h) = 2 AND len(l) + len(r) <= 7 THEN list_concat(list_concat(l, repeat(['0'], 8 - len(l) - len(r))), r)
            END AS g
  FROM {name}_4),
{name}_6 AS (
  SELECT *, CASE WHEN len(g) = 8 AND list_bool_and(list_transform(g, lambda x: regexp_full_match(x, '[0-9a-f]{{1,4}}')))
                 THEN array_to_string(list_transform(g, lambda x: lpad(bin(('0x' || x)::USMALLINT), 16, '0')), '') END AS b6
  FROM {name}_5),
{name}_bits AS (
  SELECT * EXCLUDE (is4, s, t, s6, h, l, r, g, b6),
         CASE WHEN is4 THEN 4 WHEN b6 IS NULL THEN NULL {mapped_family} ELSE 6 END AS family,
         CASE WHEN is4 THEN array_to_string(list_transform(string_split({text}, '.'), lambda o: lpad(bin(o::UTINYINT), 8, '0')), '')
              {mapped_bits} ELSE b6 END AS bits
  FROM {name}_6)
"""


#: Editor countries: each distinct address against every block whose prefix it starts with.
GEOIP_CTE = (
    """
ip_texts AS (SELECT DISTINCT contributor.ip AS ip FROM dump_revisions WHERE contributor.ip IS NOT NULL),
block_texts AS (
  SELECT iso2, regexp_extract(network, '^([^/]+)/', 1) AS addr,
         TRY_CAST(regexp_extract(network, '/([0-9]{1,3})$', 1) AS INT) AS plen
  FROM ip_blocks),"""
    + _address_bits_ctes("ipa", "ip_texts", "ip", True).rstrip()
    + ","
    + _address_bits_ctes("blk", "block_texts", "addr", False).rstrip()
    + """,
blocks AS (
  SELECT family, plen, left(bits, plen) AS prefix, iso2 FROM blk_bits
  WHERE family IS NOT NULL AND plen IS NOT NULL AND plen <= CASE WHEN family = 4 THEN 32 ELSE 128 END),
best AS (
  SELECT a.ip, arg_max_null(b.iso2, b.plen) AS iso2
  FROM ipa_bits a JOIN blocks b ON a.family = b.family AND starts_with(a.bits, b.prefix) GROUP BY a.ip),
geo AS (SELECT a.ip, CAST(a.family AS INTEGER) AS family, best.iso2 FROM ipa_bits a LEFT JOIN best USING (ip)),
revisions AS (
  SELECT h.wiki, h.ns, h.page, h.revision, h.contributor,
         CASE WHEN h.contributor IS NULL AND h.ip IS NOT NULL THEN g.iso2 END AS iso2, h."timestamp"
  FROM history h LEFT JOIN geo g ON g.ip = h.ip),
article_revisions AS (SELECT wiki, page, revision, contributor, iso2, "timestamp" FROM revisions WHERE ns = 0),
article_anon_revisions AS (SELECT wiki, page, revision, iso2, "timestamp" FROM article_revisions WHERE contributor IS NULL)
"""
)

_G = _with(HISTORY_CTE, GEOIP_CTE)

RESULT_SQL.update(
    {
        "geoip_country": _G + "SELECT ip, family, iso2 FROM geo",
        "stream_revision_countries": _G + "SELECT * FROM revisions",
        "article_revisions": _G + "SELECT * FROM article_revisions",
        "article_anon_revisions": _G + "SELECT * FROM article_anon_revisions",
        "article_anon_edits": _G
        + "SELECT wiki, page, iso2, count(*) AS num_revisions FROM article_anon_revisions GROUP BY ALL",
        "stream_article_anon_edits": _G
        + "SELECT wiki, page, iso2, count(*) AS num_revisions FROM article_anon_revisions GROUP BY ALL",
        "anon_country_year_edits": _G
        + """SELECT wiki, CAST(year("timestamp") AS INTEGER) AS year, iso2, count(*) AS num_revisions,
       count(DISTINCT page) AS num_articles
FROM article_anon_revisions GROUP BY ALL""",
        "article_editor_counts": _G
        + """SELECT wiki, page, count(*) AS revisions, count(DISTINCT contributor) AS registered_editors,
       count(*) FILTER (WHERE contributor IS NULL) AS anon_revisions,
       count(DISTINCT iso2) FILTER (WHERE contributor IS NULL) AS anon_countries,
       min("timestamp") AS first_edit, max("timestamp") AS last_edit
FROM article_revisions GROUP BY wiki, page""",
        "stream_page_stats": _H + "SELECT * FROM page_stats",
        "stream_wiki_day_edits": _H
        + """SELECT wiki, CAST(ts AS DATE) AS day, count(*) AS revisions, count(*) FILTER (WHERE c.id IS NULL) AS anon_revisions
FROM (SELECT wiki, c, CASE WHEN regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
                          THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') END AS ts FROM revs) GROUP BY ALL""",
    }
)

#: Well-formed UTF-8 sequences over upper-case hex pairs (same table as the Spark job uses).
_UTF8_HEX = (
    "[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
_Q = r"'(?:[^'\\]|\\.)*'"

#: Geotag dump lines to typed tuples, quarantined tuples, chosen article tags.
GEOTAG_CTE = f"""
dump_lines AS (
  SELECT wiki, line_no, line,
         CASE WHEN regexp_full_match(hex(line), '(?:{_UTF8_HEX})*') THEN decode(line)
              ELSE decode(unhex(regexp_replace(hex(line), '({_UTF8_HEX})|[0-9A-F]{{2}}', '\\1', 'g'))) END AS text
  FROM geotag_dump),
insert_tuples AS (
  SELECT wiki, line_no,
         regexp_extract_all(substring(text, 31), '\\(((?:[^''()]|{_Q.replace("'", "''")})*)\\)', 1) AS tups
  FROM dump_lines WHERE starts_with(text, 'INSERT INTO `geo_tags` VALUES ')),
tuples AS (
  SELECT wiki, line_no, unnest(tups) AS raw, unnest(range(1, len(tups) + 1)) AS position FROM insert_tuples),
tokens AS (
  SELECT *, CASE WHEN regexp_full_match(raw, '(?:{_Q.replace("'", "''")}|[^,'']*)(?:,(?:{_Q.replace("'", "''")}|[^,'']*))*')
                 THEN regexp_extract_all(raw, '{_Q.replace("'", "''")}|[^,'']+') END AS tok
  FROM tuples),
typed AS (
  SELECT wiki, line_no, position, raw, tok,
         CASE WHEN tok IS NULL OR len(tok) <> 11 THEN 'field_count'
              WHEN NOT regexp_full_match(tok[1], '[+-]?[0-9]+') OR TRY_CAST(tok[1] AS BIGINT) IS NULL THEN 'gt_id'
              WHEN NOT regexp_full_match(tok[2], '[+-]?[0-9]+') OR TRY_CAST(tok[2] AS BIGINT) IS NULL THEN 'gt_page_id'
              WHEN tok[3] = 'NULL' THEN 'gt_globe'
              WHEN tok[4] NOT IN ('0', '1') THEN 'gt_primary'
              WHEN tok[5] <> 'NULL' AND NOT regexp_full_match(tok[5], '[+-]?[0-9]{{1,3}}(\\.[0-9]{{1,8}})?') THEN 'gt_lat'
              WHEN tok[6] <> 'NULL' AND NOT regexp_full_match(tok[6], '[+-]?[0-9]{{1,3}}(\\.[0-9]{{1,8}})?') THEN 'gt_lon'
              WHEN tok[7] <> 'NULL' AND (NOT regexp_full_match(tok[7], '[+-]?[0-9]+') OR TRY_CAST(tok[7] AS INTEGER) IS NULL) THEN 'gt_dim'
         END AS reason
  FROM tokens),
text_fields AS (
  SELECT *, list_transform(tok, lambda t:
      CASE WHEN t = 'NULL' THEN NULL
           WHEN starts_with(t, '''') THEN array_to_string(list_transform(
                regexp_extract_all(substring(t, 2, length(t) - 2), '\\\\.|[^\\\\]+'), lambda p:
                CASE WHEN NOT starts_with(p, '\\') THEN p
                     WHEN p = '\\0' THEN chr(0) WHEN p = '\\n' THEN chr(10) WHEN p = '\\r' THEN chr(13)
                     WHEN p = '\\t' THEN chr(9) WHEN p = '\\Z' THEN chr(26) ELSE substring(p, 2, 1) END), '')
           ELSE t END) AS val
  FROM typed WHERE reason IS NULL),
parsed_tags AS (
  SELECT wiki, line_no, position, CAST(tok[1] AS BIGINT) AS gt_id, CAST(tok[2] AS BIGINT) AS gt_page_id, val[3] AS gt_globe,
         tok[4] = '1' AS gt_primary, TRY_CAST(tok[5] AS DECIMAL(11, 8)) AS gt_lat, TRY_CAST(tok[6] AS DECIMAL(11, 8)) AS gt_lon,
         TRY_CAST(tok[7] AS INTEGER) AS gt_dim, val[8] AS gt_type, val[9] AS gt_name, val[10] AS gt_country, val[11] AS gt_region
  FROM text_fields),
geo_tags AS (
  SELECT DISTINCT wiki, gt_id, gt_page_id, gt_globe, gt_primary, gt_lat, gt_lon, gt_dim, gt_type, gt_name, gt_country, gt_region
  FROM parsed_tags),
article_geotags AS (
  SELECT wiki, gt_id AS id, gt_page_id AS page, gt_primary AS "primary", gt_lat AS lat, gt_lon AS lon, gt_dim AS dim,
         gt_type AS type, gt_name AS name, gt_country AS country, gt_region AS region
  FROM geo_tags g
  WHERE gt_globe = 'earth' AND EXISTS (SELECT 1 FROM history h WHERE h.ns = 0 AND h.wiki = g.wiki AND h.page = g.gt_page_id)),
primary_tags AS (
  SELECT wiki, id, page, "primary", lat, lon, dim, type, name, country, region FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page ORDER BY "primary" DESC, id) AS rn,
           count(*) OVER (PARTITION BY wiki, page) AS n
    FROM article_geotags) WHERE rn = 1 AND n <= 4)
"""

#: Polygon layers with patched country codes, and chosen tags strictly inside their records.
PLACEMENT_CTE = """
layers AS (
  SELECT layer, gid, name,
         CASE WHEN layer = 'countries' AND name = 'France' THEN 'FR' WHEN layer = 'countries' AND name = 'Norway' THEN 'NO'
              ELSE iso_a2 END AS iso_a2,
         CASE WHEN layer = 'countries' AND name = 'France' THEN 'FRA' WHEN layer = 'countries' AND name = 'Norway' THEN 'NOT'
              ELSE iso_a3 END AS iso_a3,
         region_code, rings
  FROM (SELECT DISTINCT ON (layer, gid) * FROM boundaries
        WHERE layer IN ('countries', 'provinces', 'hexbins2', 'hexbins5'))),
polys AS (SELECT layer, gid, unnest(rings) AS pr, unnest(range(len(rings))) AS poly FROM layers),
ring_rows AS (SELECT layer, gid, poly, unnest(pr) AS v, unnest(range(len(pr))) AS ring FROM polys),
edge_rows AS (SELECT layer, gid, poly, ring, v, unnest(range(1, len(v))) AS i FROM ring_rows),
edges AS (
  SELECT layer, gid, poly, ring, v[i][1] AS x1, v[i][2] AS y1, v[i + 1][1] AS x2, v[i + 1][2] AS y2 FROM edge_rows),
boxes AS (
  SELECT layer, gid, min(least(x1, x2)) AS x0, max(greatest(x1, x2)) AS xm, min(least(y1, y2)) AS y0,
         max(greatest(y1, y2)) AS ym
  FROM edges GROUP BY layer, gid),
points AS (
  SELECT wiki, page, CAST(lon AS DOUBLE) AS px, CAST(lat AS DOUBLE) AS py FROM primary_tags
  WHERE lat IS NOT NULL AND lon IS NOT NULL),
candidates AS (
  SELECT p.*, b.layer, b.gid FROM points p JOIN boxes b ON p.px BETWEEN b.x0 AND b.xm AND p.py BETWEEN b.y0 AND b.ym),
tests AS (
  SELECT c.wiki, c.page, c.layer, c.gid, e.poly, e.ring, c.px, c.py, e.x1, e.y1, e.x2, e.y2,
         (e.x2 - e.x1) * (c.py - e.y1) - (c.px - e.x1) * (e.y2 - e.y1) AS o
  FROM candidates c JOIN edges e ON e.layer = c.layer AND e.gid = c.gid),
ring_hits AS (
  SELECT wiki, page, layer, gid, poly, ring,
         sum(CASE WHEN (y1 > py) <> (y2 > py) AND ((y2 > y1 AND o > 0) OR (y2 < y1 AND o < 0)) THEN 1 ELSE 0 END) % 2 = 1 AS odd,
         bool_or(o = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2) AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS touch
  FROM tests GROUP BY ALL),
poly_hits AS (
  SELECT wiki, page, layer, gid, poly,
         bool_or(ring = 0 AND odd AND NOT touch) AS outer_in, bool_or(ring > 0 AND (odd OR touch)) AS hole_hit
  FROM ring_hits GROUP BY ALL),
placed AS (SELECT DISTINCT wiki, page, layer, CAST(gid AS INTEGER) AS gid FROM poly_hits WHERE outer_in AND NOT hole_hit),
article_country AS (SELECT wiki, page, gid FROM placed WHERE layer = 'countries'),
article_province AS (SELECT wiki, page, gid FROM placed WHERE layer = 'provinces'),
countries AS (SELECT * FROM layers WHERE layer = 'countries'),
provinces AS (SELECT * FROM layers WHERE layer = 'provinces'),
gt_counts AS (SELECT wiki, count(*) AS num_gt_articles FROM primary_tags GROUP BY wiki)
"""

_T = _with(HISTORY_CTE, GEOTAG_CTE)
_P = _with(HISTORY_CTE, GEOTAG_CTE, PLACEMENT_CTE)
_PG = _with(HISTORY_CTE, GEOIP_CTE, GEOTAG_CTE, PLACEMENT_CTE)
_PC = _with(HISTORY_CTE, CONTROVERSY_CTE, GEOTAG_CTE, PLACEMENT_CTE)

_ANON_BY_AREA = """
SELECT a.wiki, p.gid AS {area}, a.iso2 AS editor_iso2, count(*) AS num_articles, CAST(sum(a.n) AS BIGINT) AS num_revisions
FROM (SELECT wiki, page, iso2, count(*) AS n FROM article_anon_revisions GROUP BY ALL) a
JOIN {placement} p ON p.wiki = a.wiki AND p.page = a.page GROUP BY ALL"""

RESULT_SQL.update(
    {
        "strip_invalid_utf8": _T
        + "SELECT wiki, line_no, text, CAST(octet_length(line) - strlen(text) AS INTEGER) AS removed FROM dump_lines",
        "article_geotags": _T + "SELECT * FROM article_geotags",
        "sparse_geotag_pages": _T
        + "SELECT wiki, page, count(*) AS num_tags FROM article_geotags GROUP BY wiki, page HAVING count(*) <= 4",
        "article_geotag_primary": _T + "SELECT * FROM primary_tags",
        "wiki_geotag_counts": _T + "SELECT wiki, count(*) AS num_gt_articles FROM primary_tags GROUP BY wiki",
        "article_country": _P + "SELECT * FROM article_country",
        "article_province": _P + "SELECT * FROM article_province",
        "article_hexbin2": _P + "SELECT wiki, page, gid FROM placed WHERE layer = 'hexbins2'",
        "article_hexbin5": _P + "SELECT wiki, page, gid FROM placed WHERE layer = 'hexbins5'",
        "primary_tags_without_country": _P
        + """SELECT t.wiki, t.page, t.id, t.lat, t.lon,
       CASE WHEN t.lat IS NULL OR t.lon IS NULL THEN 'no_coordinates'
            WHEN abs(t.lat) > 90 OR abs(t.lon) > 180 THEN 'out_of_range' ELSE 'outside' END AS reason
FROM primary_tags t WHERE NOT EXISTS (SELECT 1 FROM article_country c WHERE c.wiki = t.wiki AND c.page = t.page)""",
        "cross_wiki_country_coverage": _P
        + """, per AS (SELECT gid, wiki, count(*) AS n FROM article_country GROUP BY ALL),
top AS (SELECT gid, wiki, n, row_number() OVER (PARTITION BY gid ORDER BY n DESC, wiki) AS rn FROM per)
SELECT p.gid, count(*) AS num_wikis, CAST(sum(p.n) AS BIGINT) AS num_articles,
       any_value(t.wiki) AS top_wiki, any_value(t.n) AS top_wiki_articles
FROM per p JOIN top t ON t.gid = p.gid AND t.rn = 1 GROUP BY p.gid""",
        "country_article_counts": _P
        + """SELECT a.wiki, a.gid, c.iso_a2, c.name, count(*) AS num_articles, count(*) / any_value(g.num_gt_articles) AS share
FROM article_country a JOIN countries c ON c.gid = a.gid JOIN gt_counts g ON g.wiki = a.wiki GROUP BY a.wiki, a.gid, c.iso_a2, c.name""",
        "province_article_counts": _P
        + """SELECT a.wiki, a.gid, c.name, c.region_code, c.iso_a2, count(*) AS num_articles,
       count(*) / any_value(g.num_gt_articles) AS share
FROM article_province a JOIN provinces c ON c.gid = a.gid JOIN gt_counts g ON g.wiki = a.wiki
GROUP BY a.wiki, a.gid, c.name, c.region_code, c.iso_a2""",
        "hexbin_article_density": _P
        + """, per_page AS (SELECT wiki, page, count(*) AS n, count(*) FILTER (WHERE contributor IS NULL) AS anon_n
                 FROM history WHERE ns = 0 GROUP BY ALL)
SELECT p.layer, p.wiki, p.gid, count(*) AS num_articles, CAST(coalesce(sum(pp.n), 0) AS BIGINT) AS total_revisions,
       CAST(coalesce(sum(pp.anon_n), 0) AS BIGINT) AS anon_revisions
FROM placed p LEFT JOIN per_page pp ON pp.wiki = p.wiki AND pp.page = p.page
WHERE p.layer IN ('hexbins2', 'hexbins5') GROUP BY ALL""",
        "country_anon_edits": _PG + _ANON_BY_AREA.format(area="country_gid", placement="article_country"),
        "province_anon_edits": _PG + _ANON_BY_AREA.format(area="province_gid", placement="article_province"),
        "local_anon_edit_share": _PG
        + ", cae AS ("
        + _ANON_BY_AREA.format(area="country_gid", placement="article_country")
        + """)
SELECT e.wiki, e.country_gid, CAST(sum(e.num_revisions) AS BIGINT) AS anon_revisions,
       CAST(coalesce(sum(e.num_revisions) FILTER (WHERE c.iso_a2 IS NOT NULL AND c.iso_a2 <> '-99' AND e.editor_iso2 = c.iso_a2), 0) AS BIGINT) AS local_revisions,
       CAST(coalesce(sum(e.num_revisions) FILTER (WHERE e.editor_iso2 IS NULL), 0) AS BIGINT) AS unknown_revisions,
       coalesce(sum(e.num_revisions) FILTER (WHERE c.iso_a2 IS NOT NULL AND c.iso_a2 <> '-99' AND e.editor_iso2 = c.iso_a2), 0)
         / sum(e.num_revisions) AS local_share
FROM cae e LEFT JOIN countries c ON c.gid = e.country_gid GROUP BY e.wiki, e.country_gid""",
        "country_year_edits": _PG
        + """SELECT r.wiki, a.gid, CAST(year(r."timestamp") AS INTEGER) AS year, count(*) AS revisions,
       count(*) FILTER (WHERE r.contributor IS NULL) AS anon_revisions,
       count(*) FILTER (WHERE r.contributor IS NULL AND r.iso2 = c.iso_a2) AS local_anon_revisions,
       count(DISTINCT r.page) AS articles
FROM article_revisions r JOIN article_country a ON a.wiki = r.wiki AND a.page = r.page
LEFT JOIN countries c ON c.gid = a.gid GROUP BY ALL""",
        "country_controversy": _PC
        + """SELECT a.wiki, a.gid, count(*) AS num_articles, count(*) FILTER (WHERE s.controversy_score >= 1000) AS num_controv_articles,
       CAST(sum(s.controversy_score) AS BIGINT) AS total_score, max(s.controversy_score) AS max_score
FROM article_country a JOIN scores s ON s.wiki = a.wiki AND s.page = a.page AND s.ns = 0 GROUP BY a.wiki, a.gid""",
    }
)

RESULT_SQL.update(
    {
        "editor_tenure": _H
        + """SELECT wiki, contributor, min("timestamp") AS first_edit, max("timestamp") AS last_edit,
       CAST(year(min("timestamp")) AS INTEGER) AS first_year, CAST(year(max("timestamp")) AS INTEGER) AS last_year,
       count(*) AS num_revisions, count(DISTINCT page) AS pages_edited
FROM history WHERE contributor IS NOT NULL GROUP BY wiki, contributor""",
        "edition_growth_by_country": _P
        + """, per_year AS (
  SELECT a.wiki, a.gid, CAST(year(s.created_at) AS INTEGER) AS year, count(*) AS new_articles
  FROM article_country a JOIN page_stats s ON s.wiki = a.wiki AND s.page = a.page AND s.ns = 0
  WHERE s.created_at IS NOT NULL GROUP BY ALL)
SELECT wiki, gid, year, new_articles,
       CAST(sum(new_articles) OVER (PARTITION BY wiki, gid ORDER BY year) AS BIGINT) AS articles_to_date
FROM per_year""",
        "country_controversy_share": _PC
        + """, per_edition AS (
  SELECT a.wiki, a.gid, count(*) AS n, count(*) FILTER (WHERE s.controversy_score >= 1000) AS c
  FROM article_country a JOIN scores s ON s.wiki = a.wiki AND s.page = a.page AND s.ns = 0 GROUP BY a.wiki, a.gid)
SELECT e.gid, k.iso_a2, k.name, count(*) AS num_wikis, CAST(sum(e.n) AS BIGINT) AS num_articles,
       CAST(sum(e.c) AS BIGINT) AS num_controv_articles, sum(e.c) / sum(e.n) AS controv_share
FROM per_edition e LEFT JOIN countries k ON k.gid = e.gid GROUP BY e.gid, k.iso_a2, k.name""",
    }
)

RESULT_SQL["editor_revert_involvement"] = _C + """, made AS (SELECT wiki, reverter AS editor, count(*) AS n FROM events GROUP BY ALL),
received AS (SELECT wiki, reverted AS editor, count(*) AS n FROM events GROUP BY ALL),
sides AS (SELECT wiki, page, a AS editor, b AS partner FROM mutual UNION ALL SELECT wiki, page, b, a FROM mutual),
mutual_by_editor AS (
  SELECT wiki, editor, count(DISTINCT page) AS pages, count(*) AS partners FROM sides GROUP BY ALL),
editors AS (SELECT wiki, editor FROM made UNION SELECT wiki, editor FROM received UNION SELECT wiki, editor FROM mutual_by_editor)
SELECT e.wiki, e.editor, CAST(coalesce(m.n, 0) AS BIGINT) AS reverts_made, CAST(coalesce(r.n, 0) AS BIGINT) AS reverts_received,
       CAST(coalesce(x.pages, 0) AS BIGINT) AS mutual_pages, CAST(coalesce(x.partners, 0) AS BIGINT) AS mutual_partners
FROM editors e LEFT JOIN made m USING (wiki, editor) LEFT JOIN received r USING (wiki, editor)
LEFT JOIN mutual_by_editor x USING (wiki, editor)
WHERE e.editor <> ''"""

#: Article edit intervals as DuckDB SQL.  It states the job's result exactly
#: while an article has fewer timed gaps than the median sketch's accuracy
#: (then the sketch keeps every value and returns the lower median), so the
#: tests compare it there; it is not an entry of ``RESULT_SQL``.
ARTICLE_EDIT_INTERVALS_SQL = _H + """SELECT wiki, page, count(*) AS revisions, count(g) AS gaps, max(g) AS max_gap_seconds,
       quantile_disc(g, 0.5) AS median_gap_seconds
FROM (SELECT wiki, page,
             CAST(epoch("timestamp") - epoch(lag("timestamp") OVER (PARTITION BY wiki, page ORDER BY seq)) AS BIGINT) AS g
      FROM history WHERE ns = 0)
GROUP BY wiki, page"""
