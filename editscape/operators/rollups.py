"""Per-article, per-country, per-year and per-edition summaries.

Aggregations are written so that the counted key is unique in the input where
possible (``count`` instead of ``count_distinct``), and large inputs are
aggregated before they are joined to small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscape.functions.numeric import share
from editscape.functions.time import revision_year
from editscape.operators.controversy import CONTROVERSY_THRESHOLD
from editscape.operators.ordered import BLOCK, previous_in_group
from editscape.operators.revisions import distinct_pages


def _one():
    return F.lit(1)


def article_reg_edits(article_revs: DataFrame) -> DataFrame:
    """wiki, page, contributor, num_revisions for registered (id not NULL, 0 included) editors."""
    return (
        article_revs.where(F.col("contributor").isNotNull())
        .groupBy("wiki", "page", "contributor")
        .agg(F.count(_one()).alias("num_revisions"))
    )


def article_anon_edits(article_revs: DataFrame) -> DataFrame:
    """wiki, page, iso2, num_revisions for anonymous editors; a NULL country is its own group."""
    return (
        article_revs.where(F.col("contributor").isNull())
        .groupBy("wiki", "page", "iso2")
        .agg(F.count(_one()).alias("num_revisions"))
    )


def _anon_edits_by_area(anon_edits: DataFrame, placement: DataFrame, area: str) -> DataFrame:
    # (wiki, page, iso2) is unique in anon_edits and (wiki, page, gid) in placement,
    # so each (wiki, gid, iso2) group holds each page once: count() is the distinct count.
    return (
        anon_edits.join(placement, ["wiki", "page"])
        .groupBy("wiki", F.col("gid").alias(area), F.col("iso2").alias("editor_iso2"))
        .agg(F.count(_one()).alias("num_articles"), F.sum("num_revisions").alias("num_revisions"))
    )


def country_anon_edits(anon_edits: DataFrame, article_country: DataFrame) -> DataFrame:
    """wiki, country_gid, editor_iso2, num_articles, num_revisions."""
    return _anon_edits_by_area(anon_edits, article_country, "country_gid")


def province_anon_edits(anon_edits: DataFrame, article_province: DataFrame) -> DataFrame:
    """wiki, province_gid, editor_iso2, num_articles, num_revisions."""
    return _anon_edits_by_area(anon_edits, article_province, "province_gid")


def page_years(stats: DataFrame) -> DataFrame:
    """year, wiki, page, is_first_year from each page's creation year to the last creation year.

    The last year is a scalar subquery over all editions, evaluated once and
    inlined into the scan; each page then expands locally, with no join.
    """
    last_year = stats.select(F.max(revision_year("created_at"))).scalar()
    first = revision_year("created_at")
    return stats.select(
        F.explode(F.sequence(first, last_year)).alias("year"), "wiki", "page", first.alias("__first")
    ).select("year", "wiki", "page", (F.col("year") == F.col("__first")).alias("is_first_year"))


def wiki_year_new_pages(stats: DataFrame) -> DataFrame:
    """wiki, year, new_pages, existing_pages, new_articles for every year of page_years.

    Counts per creation year are summed forward over the edition's years, which
    gives the page_years counts without expanding every page.
    """
    first = revision_year("created_at")
    per_year = stats.groupBy("wiki", first.alias("year")).agg(
        F.count(_one()).alias("new_pages"), F.count_if(F.col("ns") == 0).alias("new_articles")
    )
    last_year = stats.select(F.max(first)).scalar()
    years = per_year.groupBy("wiki").agg(F.min("year").alias("y0")).select(
        "wiki", F.explode(F.sequence("y0", last_year)).alias("year")
    )
    running = Window.partitionBy("wiki").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return (
        years.join(per_year, ["wiki", "year"], "left")
        .select(
            "wiki",
            "year",
            F.coalesce("new_pages", F.lit(0)).alias("new_pages"),
            F.coalesce("new_articles", F.lit(0)).alias("new_articles"),
        )
        .withColumn("existing_pages", F.sum("new_pages").over(running))
        .select("wiki", "year", "new_pages", "existing_pages", "new_articles")
    )


def wiki_page_counts(stats: DataFrame) -> DataFrame:
    """wiki, num_pages, num_articles: pages (and ns = 0 pages) that have revisions."""
    return stats.groupBy("wiki").agg(
        F.count(_one()).alias("num_pages"), F.count_if(F.col("ns") == 0).alias("num_articles")
    )


def wiki_geotag_counts(primary: DataFrame) -> DataFrame:
    """wiki, num_gt_articles: articles with a chosen geotag."""
    return primary.groupBy("wiki").agg(F.count(_one()).alias("num_gt_articles"))


def controversial_articles(scores: DataFrame, threshold: int = CONTROVERSY_THRESHOLD) -> DataFrame:
    return scores.where((F.col("ns") == 0) & (F.col("controversy_score") >= threshold))


def wiki_controversy_counts(scores: DataFrame, threshold: int = CONTROVERSY_THRESHOLD) -> DataFrame:
    """wiki, num_controv_articles: articles scoring at least ``threshold``."""
    return controversial_articles(scores, threshold).groupBy("wiki").agg(F.count(_one()).alias("num_controv_articles"))


def anon_country_year_edits(anon_revs: DataFrame) -> DataFrame:
    """wiki, year, iso2, num_revisions, num_articles for anonymous article revisions."""
    per_page = anon_revs.groupBy("wiki", revision_year("timestamp").alias("year"), "iso2", "page").agg(
        F.count(_one()).alias("n")
    )
    return per_page.groupBy("wiki", "year", "iso2").agg(
        F.sum("n").alias("num_revisions"), F.count(_one()).alias("num_articles")
    )


def article_editor_counts(article_revs: DataFrame) -> DataFrame:
    """Per article: revisions, registered editors, anonymous revisions, editor countries, first/last edit.

    Two aggregation levels: per (page, contributor, iso2) then per page, so
    both distinct counts become plain counts of the first level's rows.
    """
    anon = F.col("contributor").isNull()
    level1 = article_revs.groupBy("wiki", "page", "contributor", F.when(anon, F.col("iso2")).alias("c")).agg(
        F.count(_one()).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    return level1.groupBy("wiki", "page").agg(
        F.sum("n").alias("revisions"),
        F.count("contributor").alias("registered_editors"),
        F.coalesce(F.sum(F.when(anon, F.col("n"))), F.lit(0)).alias("anon_revisions"),
        F.count_if(anon & F.col("c").isNotNull()).alias("anon_countries"),
        F.min("t0").alias("first_edit"),
        F.max("t1").alias("last_edit"),
    )


def country_year_edits(article_revs: DataFrame, article_country: DataFrame, countries: DataFrame) -> DataFrame:
    """wiki, gid, year, revisions, anon_revisions, local_anon_revisions, articles."""
    anon = F.col("contributor").isNull()
    per_page = article_revs.groupBy(
        "wiki", "page", revision_year("timestamp").alias("year"), F.when(anon, F.col("iso2")).alias("iso2")
    ).agg(F.count(_one()).alias("n"), F.count_if(anon).alias("anon_n"))
    codes = countries.select("gid", F.col("iso_a2").alias("country_iso2"))
    placed = per_page.join(article_country, ["wiki", "page"]).join(codes, "gid", "left")
    local = F.when(F.col("iso2") == F.col("country_iso2"), F.col("anon_n")).otherwise(0)
    per_gid_page = placed.groupBy("wiki", "gid", "year", "page").agg(
        F.sum("n").alias("n"), F.sum("anon_n").alias("anon_n"), F.sum(local).alias("local_n")
    )
    return per_gid_page.groupBy("wiki", "gid", "year").agg(
        F.sum("n").alias("revisions"),
        F.sum("anon_n").alias("anon_revisions"),
        F.sum("local_n").alias("local_anon_revisions"),
        F.count(_one()).alias("articles"),
    )


def wiki_year_edits(revisions: DataFrame) -> DataFrame:
    """wiki, year, revisions, article_revisions, anon_revisions, registered_editors, pages_edited."""
    return revisions.groupBy("wiki", revision_year("timestamp").alias("year")).agg(
        F.count(_one()).alias("revisions"),
        F.count_if(F.col("ns") == 0).alias("article_revisions"),
        F.count_if(F.col("contributor").isNull()).alias("anon_revisions"),
        F.count_distinct("contributor").alias("registered_editors"),
        F.count_distinct("page").alias("pages_edited"),
    )


def wiki_namespace_stats(pages: DataFrame, revisions: DataFrame) -> DataFrame:
    """wiki, ns, pages, redirects, empty_pages, revisions, anon_revisions, anon_share."""
    per_page = revisions.groupBy("wiki", "page").agg(
        F.count(_one()).alias("n"), F.count_if(F.col("contributor").isNull()).alias("anon_n")
    )
    listed = distinct_pages(pages, "wiki", "page_id", "ns", "redirect").select(
        "wiki", F.col("page_id").alias("page"), "ns", "redirect"
    )
    joined = listed.join(per_page, ["wiki", "page"], "left")
    out = joined.groupBy("wiki", "ns").agg(
        F.count(_one()).alias("pages"),
        F.count("redirect").alias("redirects"),
        F.count_if(F.col("n").isNull()).alias("empty_pages"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("revisions"),
        F.coalesce(F.sum("anon_n"), F.lit(0)).alias("anon_revisions"),
    )
    return out.withColumn("anon_share", share("anon_revisions", "revisions"))


def wiki_revert_rates(history: DataFrame, events: DataFrame, pairs: DataFrame) -> DataFrame:
    """wiki, revisions, reverts, revert_share, articles_with_mutual."""
    revs = history.groupBy("wiki").agg(F.count(_one()).alias("revisions"))
    reverts = events.groupBy("wiki").agg(F.count(_one()).alias("reverts"))
    article_pages = history.where(F.col("ns") == 0).select("wiki", "page").distinct()
    mutual = (
        pairs.select("wiki", "page").distinct()
        .join(article_pages, ["wiki", "page"], "left_semi")
        .groupBy("wiki")
        .agg(F.count(_one()).alias("articles_with_mutual"))
    )
    out = revs.join(reverts, "wiki", "left").join(mutual, "wiki", "left")
    return out.select(
        "wiki",
        "revisions",
        F.coalesce("reverts", F.lit(0)).alias("reverts"),
        share(F.coalesce("reverts", F.lit(0)), "revisions").alias("revert_share"),
        F.coalesce("articles_with_mutual", F.lit(0)).alias("articles_with_mutual"),
    )


def top_controversial_articles(
    scores: DataFrame, pages: DataFrame, stats: DataFrame, k: int = 10
) -> DataFrame:
    """wiki, rank, page, title, controversy_score, num_revisions: each edition's k most contested articles.

    rank = 1 + articles with a strictly higher score, so ties at the cut all
    stay.  The ``rank() <= k`` filter becomes a per-partition group limit
    before the shuffle, so only top candidates move.
    """
    w = Window.partitionBy("wiki").orderBy(F.desc("controversy_score"))
    top = (
        scores.where((F.col("ns") == 0) & (F.col("controversy_score") > 0))
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
    )
    titles = distinct_pages(pages, "wiki", "page_id", "title").select("wiki", F.col("page_id").alias("page"), "title")
    return (
        top.join(titles, ["wiki", "page"], "left")
        .join(stats.select("wiki", "page", "num_revisions"), ["wiki", "page"], "left")
        .select("wiki", F.col("rank").cast("int").alias("rank"), "page", "title", "controversy_score", "num_revisions")
    )


def area_article_counts(placement: DataFrame, gt_counts: DataFrame) -> DataFrame:
    """wiki, gid, num_articles, share of the edition's geotagged articles."""
    counts = placement.groupBy("wiki", "gid").agg(F.count(_one()).alias("num_articles"))
    return counts.join(gt_counts, "wiki", "left").withColumn(
        "share", share("num_articles", "num_gt_articles")
    ).drop("num_gt_articles")


def country_article_counts(article_country: DataFrame, countries: DataFrame, gt_counts: DataFrame) -> DataFrame:
    """wiki, gid, iso_a2, name, num_articles, share."""
    return area_article_counts(article_country, gt_counts).join(
        countries.select("gid", "iso_a2", "name"), "gid", "left"
    ).select("wiki", "gid", "iso_a2", "name", "num_articles", "share")


def province_article_counts(article_province: DataFrame, provinces: DataFrame, gt_counts: DataFrame) -> DataFrame:
    """wiki, gid, name, region_code, iso_a2, num_articles, share."""
    return area_article_counts(article_province, gt_counts).join(
        provinces.select("gid", "name", "region_code", "iso_a2"), "gid", "left"
    ).select("wiki", "gid", "name", "region_code", "iso_a2", "num_articles", "share")


def country_controversy(
    article_country: DataFrame, scores: DataFrame, threshold: int = CONTROVERSY_THRESHOLD
) -> DataFrame:
    """wiki, gid, num_articles, num_controv_articles, total_score, max_score."""
    articles = scores.where(F.col("ns") == 0).select("wiki", "page", "controversy_score")
    return (
        article_country.join(articles, ["wiki", "page"])
        .groupBy("wiki", "gid")
        .agg(
            F.count(_one()).alias("num_articles"),
            F.count_if(F.col("controversy_score") >= threshold).alias("num_controv_articles"),
            F.sum("controversy_score").alias("total_score"),
            F.max("controversy_score").alias("max_score"),
        )
    )


def cross_wiki_country_coverage(article_country: DataFrame) -> DataFrame:
    """gid, num_wikis, num_articles, top_wiki, top_wiki_articles."""
    per_wiki = article_country.groupBy("gid", "wiki").agg(F.count(_one()).alias("n"))
    best = F.min_by(F.struct(F.col("wiki"), F.col("n")), F.struct((-F.col("n")).alias("neg"), F.col("wiki")))
    return per_wiki.groupBy("gid").agg(
        F.count(_one()).alias("num_wikis"), F.sum("n").alias("num_articles"), best.alias("top")
    ).select("gid", "num_wikis", "num_articles", F.col("top.wiki").alias("top_wiki"), F.col("top.n").alias("top_wiki_articles"))


def primary_tags_without_country(primary: DataFrame, article_country: DataFrame) -> DataFrame:
    """wiki, page, id, lat, lon, reason for chosen tags that fall in no country."""
    lat, lon = F.col("lat"), F.col("lon")
    reason = (
        F.when(lat.isNull() | lon.isNull(), "no_coordinates")
        .when((F.abs(lat) > 90) | (F.abs(lon) > 180), "out_of_range")
        .otherwise("outside")
    )
    return primary.join(article_country.select("wiki", "page"), ["wiki", "page"], "left_anti").select(
        "wiki", "page", "id", "lat", "lon", reason.alias("reason")
    )


def local_anon_edit_share(country_edits: DataFrame, countries: DataFrame) -> DataFrame:
    """wiki, country_gid, anon_revisions, local_revisions, unknown_revisions, local_share."""
    codes = countries.select(F.col("gid").alias("country_gid"), F.col("iso_a2").alias("country_iso2"))
    known = F.col("country_iso2").isNotNull() & (F.col("country_iso2") != "-99")
    local = F.when(known & (F.col("editor_iso2") == F.col("country_iso2")), F.col("num_revisions")).otherwise(0)
    out = country_edits.join(codes, "country_gid", "left").groupBy("wiki", "country_gid").agg(
        F.sum("num_revisions").alias("anon_revisions"),
        F.sum(local).alias("local_revisions"),
        F.coalesce(F.sum(F.when(F.col("editor_iso2").isNull(), F.col("num_revisions"))), F.lit(0)).alias(
            "unknown_revisions"
        ),
    )
    return out.withColumn("local_share", share("local_revisions", "anon_revisions"))


def hexbin_article_density(placements: dict[str, DataFrame], article_revs: DataFrame) -> DataFrame:
    """layer, wiki, gid, num_articles, total_revisions, anon_revisions for hexagon layers."""
    per_page = article_revs.groupBy("wiki", "page").agg(
        F.count(_one()).alias("n"), F.count_if(F.col("contributor").isNull()).alias("anon_n")
    )
    stacked = None
    for name, df in placements.items():
        tagged = df.select(F.lit(name).alias("layer"), "wiki", "page", "gid")
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    return (
        stacked.join(per_page, ["wiki", "page"], "left")
        .groupBy("layer", "wiki", "gid")
        .agg(
            F.count(_one()).alias("num_articles"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_revisions"),
            F.coalesce(F.sum("anon_n"), F.lit(0)).alias("anon_revisions"),
        )
    )


def wiki_list(pages: DataFrame) -> DataFrame:
    """position, wiki for loaded editions whose names end in 'wiki', in code-point order."""
    names = pages.select("wiki").distinct().where(F.col("wiki").endswith("wiki"))
    return names.select(F.row_number().over(Window.orderBy("wiki")).cast("int").alias("position"), "wiki")


def edition_growth_by_country(article_country: DataFrame, stats: DataFrame) -> DataFrame:
    """wiki, gid, year, new_articles, articles_to_date for located articles by creation year.

    An article's year is the year of its first revision; articles whose
    revisions carry no valid time have no year and are not counted.  Rows
    exist for the years in which the country gained an article.  The running
    total is a window over one (edition, country), which holds one row per
    year, so no group can grow with the data.
    """
    created = stats.where((F.col("ns") == 0) & F.col("created_at").isNotNull()).select(
        "wiki", "page", revision_year("created_at").alias("year")
    )
    per_year = (
        article_country.join(created, ["wiki", "page"])
        .groupBy("wiki", "gid", "year")
        .agg(F.count(_one()).alias("new_articles"))
    )
    to_date = Window.partitionBy("wiki", "gid").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("articles_to_date", F.sum("new_articles").over(to_date))


def editor_tenure(history: DataFrame) -> DataFrame:
    """wiki, contributor, first_edit, last_edit, first_year, last_year, num_revisions, pages_edited.

    One row per registered editor (user id not NULL) of each edition.  The
    first level groups by (editor, page) and the second by editor, so the
    page count is a plain count and a very active editor is combined map-side
    at both levels.
    """
    per_page = (
        history.where(F.col("contributor").isNotNull())
        .groupBy("wiki", "contributor", "page")
        .agg(F.count(_one()).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    )
    return (
        per_page.groupBy("wiki", "contributor")
        .agg(
            F.min("t0").alias("first_edit"),
            F.max("t1").alias("last_edit"),
            F.sum("n").alias("num_revisions"),
            F.count(_one()).alias("pages_edited"),
        )
        .select(
            "wiki", "contributor", "first_edit", "last_edit",
            revision_year("first_edit").alias("first_year"), revision_year("last_edit").alias("last_year"),
            "num_revisions", "pages_edited",
        )
    )


def country_controversy_share(per_edition: DataFrame, countries: DataFrame) -> DataFrame:
    """gid, iso_a2, name, num_wikis, num_articles, num_controv_articles, controv_share.

    ``per_edition`` is the ``country_controversy`` result; its counts are
    summed over editions, so the share is that of all located articles of the
    country, whichever edition holds them.
    """
    totals = per_edition.groupBy("gid").agg(
        F.count(_one()).alias("num_wikis"),
        F.sum("num_articles").alias("num_articles"),
        F.sum("num_controv_articles").alias("num_controv_articles"),
    )
    return (
        totals.join(countries.select("gid", "iso_a2", "name"), "gid", "left")
        .withColumn("controv_share", share("num_controv_articles", "num_articles"))
        .select("gid", "iso_a2", "name", "num_wikis", "num_articles", "num_controv_articles", "controv_share")
    )




def article_edit_intervals(article_history: DataFrame, block: int = BLOCK) -> DataFrame:
    """wiki, page, revisions, gaps, max_gap_seconds, median_gap_seconds per article.

    A gap is the time from one revision to the next in document order, in
    seconds; it is counted only when both revisions carry a valid time and
    can be negative for a backdated revision.  The lag is the two-level
    document-order lag, so a very long history is still spread over tasks,
    and the median is the exact lower one, from mergeable counts of equal gaps.
    """
    time = F.col("timestamp")  # counted without a time zone, so clock changes don't matter
    days = F.datediff(time.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    revs = article_history.select("wiki", "page", "seq", seconds.alias("t"))
    lagged = previous_in_group(revs, ["wiki", "page"], "seq", ["t"], block=block)
    gap = F.col("t") - F.col("prev_t")
    return lagged.groupBy("wiki", "page").agg(
        F.count(_one()).alias("revisions"),
        F.count(gap).alias("gaps"),
        F.max(gap).alias("max_gap_seconds"),
        F.expr("percentile_disc(0.5) within group (order by t - prev_t)").cast("bigint").alias("median_gap_seconds"),
    )


def country_edit_balance(anon_edits: DataFrame, article_country: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country: articles, anonymous edits received from inside, abroad and unknown places, and edits given abroad.

    ``given_abroad`` counts the edits that a country's own editors make to
    articles placed in some country but not in this one. That is all their edits to placed
    articles less those to its own, so each edit counts once however many countries overlap,
    and no edit meets every country. A country without a code gives and receives nothing local.
    """
    placed = anon_edits.join(article_country, ["wiki", "page"]).groupBy("gid", "iso2").agg(F.sum("num_revisions").alias("edits"))
    given = anon_edits.join(article_country.select("wiki", "page").distinct(), ["wiki", "page"], "left_semi")
    by_code = given.where("iso2 is not null").groupBy(F.col("iso2").alias("code")).agg(F.sum("num_revisions").alias("given"))
    articles = article_country.groupBy("gid").agg(F.count(_one()).alias("articles"))
    known = countries.select("gid", "name", "iso_a2", F.when(F.col("iso_a2") != "-99", F.col("iso_a2")).alias("code"))
    local = F.coalesce(F.col("iso2") == F.col("code"), F.lit(False))
    received = (
        placed.join(known.select("gid", "code"), "gid")
        .groupBy("gid")
        .agg(
            F.sum(F.when(local, F.col("edits"))).alias("received_local"),
            F.sum(F.when(F.col("iso2").isNotNull() & ~local, F.col("edits"))).alias("received_abroad"),
            F.sum(F.when(F.col("iso2").isNull(), F.col("edits"))).alias("received_unknown"),
        )
    )
    counts = ["articles", "received_local", "received_abroad", "received_unknown", "given"]
    joined = known.join(articles, "gid", "left").join(received, "gid", "left").join(by_code, "code", "left").fillna(0, counts)
    given_abroad = F.col("given") - F.col("received_local")
    return joined.select(
        "gid", "name", "iso_a2", *counts[:4], given_abroad.alias("given_abroad"), (given_abroad - F.col("received_abroad")).alias("balance")
    )
