"""Query jobs: each takes a session and a dataset folder and returns a DataFrame.

These are the entry points a scheduler calls; they read the raw inputs of the
folder and build the answer lazily from the shared relations in
``WikiData``.  Jobs that store or export data live in
``editscape.plans.store_jobs`` (built on ``editscape.plans.load``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscape.operators import approx, country_links, hotspots, quality, redirects, rollups
from editscape.operators import controversy as contro
from editscape.operators.concentration import wiki_edit_concentration as edit_concentration
from editscape.operators.geoip import geoip_country as resolve_ips
from editscape.operators.geotags import sparse_geotag_pages as sparse_pages
from editscape.operators.linked_conflicts import linked_conflicts as link_conflicts
from editscape.operators.near_places import near_places
from editscape.operators.retention import editor_retention as retained_editors
from editscape.operators.revisions import revision_times
from editscape.operators.undone_edits import country_undone_edits as undone_by_country
from editscape.operators.yearly_controversy import yearly_controversy_scores as yearly_scores
from editscape.plans.relations import WikiData
from editscape.session import stored
from editscape.sources import catalog, geotag_dump


def _data(spark: SparkSession, root: str) -> WikiData:
    return WikiData(spark, root)


# revisions ---------------------------------------------------------------------
def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """History rows in document order (internal relation; carries IPs)."""
    return _data(spark, root).history


def revision_time(spark: SparkSession, root: str) -> DataFrame:
    """wiki, rev_id, timestamp, year for each distinct dump revision."""
    return revision_times(_data(spark, root).inputs.dump_revisions)


def geoip_country(spark: SparkSession, root: str) -> DataFrame:
    """ip, family, iso2 for every distinct editor IP text in the dumps."""
    d = _data(spark, root)
    return resolve_ips(d.inputs.dump_revisions.select(F.col("contributor.ip").alias("ip")), d.inputs.ip_blocks)


def article_revisions(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).article_revisions


def article_anon_revisions(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).article_anon_revisions


def page_stats(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).page_stats


def article_reg_edits(spark: SparkSession, root: str) -> DataFrame:
    return rollups.article_reg_edits(_data(spark, root).article_revisions)


def article_anon_edits(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).article_anon_edits


def anon_country_year_edits(spark: SparkSession, root: str) -> DataFrame:
    return rollups.anon_country_year_edits(_data(spark, root).article_anon_revisions)


def article_editor_counts(spark: SparkSession, root: str) -> DataFrame:
    return rollups.article_editor_counts(_data(spark, root).article_revisions)


def page_years(spark: SparkSession, root: str) -> DataFrame:
    return rollups.page_years(_data(spark, root).page_stats)


def wiki_year_new_pages(spark: SparkSession, root: str) -> DataFrame:
    return rollups.wiki_year_new_pages(_data(spark, root).page_stats)


def wiki_year_edits(spark: SparkSession, root: str) -> DataFrame:
    """Per edition and year; no editor countries are needed, so the IP lookup is skipped."""
    return rollups.wiki_year_edits(_data(spark, root).history)


def wiki_page_counts(spark: SparkSession, root: str) -> DataFrame:
    return rollups.wiki_page_counts(_data(spark, root).page_stats)


def wiki_namespace_stats(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return rollups.wiki_namespace_stats(d.inputs.dump_pages, d.history)


def wiki_list(spark: SparkSession, root: str) -> DataFrame:
    return rollups.wiki_list(_data(spark, root).inputs.dump_pages)


# geotags and places -------------------------------------------------------------------
def strip_invalid_utf8(spark: SparkSession, root: str) -> DataFrame:
    return geotag_dump.dump_text(_data(spark, root).inputs.geotag_dump)


def article_geotags(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).article_geotags


def sparse_geotag_pages(spark: SparkSession, root: str) -> DataFrame:
    return sparse_pages(_data(spark, root).article_geotags)


def article_geotag_primary(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).article_geotag_primary


def article_country(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).article_country


def article_province(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).article_province


def article_hexbin2(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).placement("hexbins2")


def article_hexbin5(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).placement("hexbins5")


def hexbin_article_density(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    placements = {"hexbins2": d.placement("hexbins2"), "hexbins5": d.placement("hexbins5")}
    return rollups.hexbin_article_density(placements, d.history.where("ns = 0"))


def wiki_geotag_counts(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).wiki_geotag_counts


def country_anon_edits(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return rollups.country_anon_edits(d.article_anon_edits, d.article_country)


def approx_country_anon_edits(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return approx.approx_country_anon_edits(d.article_anon_edits, d.article_country)


def province_anon_edits(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return rollups.province_anon_edits(d.article_anon_edits, d.article_province)


def country_article_counts(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return rollups.country_article_counts(d.article_country, d.layer("countries"), d.wiki_geotag_counts)


def province_article_counts(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return rollups.province_article_counts(d.article_province, d.layer("provinces"), d.wiki_geotag_counts)


def local_anon_edit_share(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    edits = rollups.country_anon_edits(d.article_anon_edits, d.article_country)
    return rollups.local_anon_edit_share(edits, d.layer("countries"))


def country_year_edits(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return rollups.country_year_edits(d.article_revisions, d.article_country, d.layer("countries"))


def cross_wiki_country_coverage(spark: SparkSession, root: str) -> DataFrame:
    return rollups.cross_wiki_country_coverage(_data(spark, root).article_country)


def primary_tags_without_country(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return rollups.primary_tags_without_country(d.article_geotag_primary, d.article_country)


def country_controversy(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    d.keep_history()
    return rollups.country_controversy(d.article_country, d.page_controversy)



def edition_growth_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Yearly new located articles per edition and country, with the running total."""
    d = _data(spark, root)
    return rollups.edition_growth_by_country(d.article_country, d.page_stats)


def country_controversy_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each country's located articles, over all editions, that are controversial."""
    d = _data(spark, root)
    d.keep_history()
    per_edition = rollups.country_controversy(d.article_country, d.page_controversy)
    return rollups.country_controversy_share(per_edition, d.layer("countries"))


def article_edit_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per article: longest and median time between consecutive revisions, to find bursts of editing."""
    return rollups.article_edit_intervals(_data(spark, root).history.where(F.col("ns") == 0))

# controversy ----------------------------------------------------------------------------
def editor_identity(spark: SparkSession, root: str) -> DataFrame:
    return contro.editor_identity(_data(spark, root).history)


def editor_edit_counts(spark: SparkSession, root: str) -> DataFrame:
    return contro.editor_edit_counts(contro.editor_identity(_data(spark, root).history))


def revert_events(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).controversy.revert_events


def revert_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).controversy.revert_pair_counts


def mutual_revert_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).controversy.mutual_revert_pairs


def mutual_reverter_count(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).controversy.mutual_reverter_count


def mutual_pairs_without_top(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).controversy.mutual_pairs_without_top



def editor_tenure(spark: SparkSession, root: str) -> DataFrame:
    """First and last edit of each registered editor per edition, with revision and page counts."""
    return rollups.editor_tenure(_data(spark, root).history)


def editor_revert_involvement(spark: SparkSession, root: str) -> DataFrame:
    """Reverts made and received and mutual-revert partners of each editor per edition."""
    c = _data(spark, root).controversy
    return contro.editor_revert_involvement(c.revert_pair_counts, c.mutual_revert_pairs)


def page_controversy(spark: SparkSession, root: str) -> DataFrame:
    return _data(spark, root).page_controversy


def top_controversial_articles(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return rollups.top_controversial_articles(d.page_controversy, d.inputs.dump_pages, d.page_stats)


def wiki_controversy_counts(spark: SparkSession, root: str) -> DataFrame:
    return rollups.wiki_controversy_counts(_data(spark, root).page_controversy)


def approx_wiki_controversy_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_wiki_controversy_counts(_data(spark, root).page_controversy)


def approx_wiki_page_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_wiki_page_counts(_data(spark, root).page_stats)


def wiki_revert_rates(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    c = d.controversy
    return rollups.wiki_revert_rates(d.history, c.revert_events, c.mutual_revert_pairs)


def yearly_controversy_scores(spark: SparkSession, root: str) -> DataFrame:
    """Controversy score of every contested article at the end of each year, with its change."""
    return yearly_scores(_data(spark, root).keep_history())


def linked_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of contested articles that share fighters, directly or through others."""
    d = _data(spark, root)
    articles = d.keep_history().where("ns = 0")
    return link_conflicts(contro.Controversy(articles, d.controversy_block).mutual_revert_pairs)


# comparisons between places and editions ------------------------------------------------
def country_undone_edits(spark: SparkSession, root: str) -> DataFrame:
    """Anonymous edits by article country and editor country, and how many were undone later."""
    d = _data(spark, root)
    d.keep_history()
    return undone_by_country(d.article_anon_revisions, d.history, stored(d.article_country, "article-country"))


def country_edit_balance(spark: SparkSession, root: str) -> DataFrame:
    """Anonymous edits that countries' articles receive, against those their editors make abroad."""
    d = _data(spark, root)
    return rollups.country_edit_balance(stored(d.article_anon_edits, "anon-edits"), stored(d.article_country, "article-country"), d.layer("countries"))


def cross_edition_places(spark: SparkSession, root: str) -> DataFrame:
    """The nearest article of another edition for every geotagged article."""
    return near_places(stored(_data(spark, root).article_geotag_primary, "chosen-geotags"))


def wiki_edit_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly each edition's article edits are spread over its registered editors; no IP lookup is needed."""
    return edit_concentration(rollups.article_reg_edits(_data(spark, root).history.where("ns = 0")))


def editor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many registered editors who started in one year still edit articles in each later year."""
    return retained_editors(_data(spark, root).history.where("ns = 0"))


def country_text_growth(spark: SparkSession, root: str) -> DataFrame:
    """Article text about each country at the end of every year, per edition."""
    d = _data(spark, root)
    return country_links.country_text_growth(d.inputs.dump_pages, d.inputs.dump_revisions, stored(d.article_country, "article-country"))


def country_shared_editors(spark: SparkSession, root: str) -> DataFrame:
    """Registered editors that every two countries have in common."""
    d = _data(spark, root)
    return country_links.country_shared_editors(rollups.article_reg_edits(d.history.where("ns = 0")), d.article_country)


def merge_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Articles with the histories of all redirects that lead to them."""
    d = _data(spark, root)
    return redirects.merge_redirects(d.inputs.dump_pages, d.page_stats)


def hexbin_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Getis-Ord scores of the edits of articles in each hexagon and around it."""
    hexagons = _data(spark, root).layers.where(F.col("layer").isin("hexbins2", "hexbins5"))
    return hotspots.hexbin_hotspots(hexagons, hexbin_article_density(spark, root))


# catalog and data quality --------------------------------------------------------------
def wiki_catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return catalog.wiki_catalog_scan(d.inputs.wiki_catalog, d.inputs.dump_pages)


def catalog_vs_loaded(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return catalog.catalog_vs_loaded(d.inputs.wiki_catalog, d.inputs.dump_pages, d.inputs.dump_revisions)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    parsed = geotag_dump.parsed_geotags(d.inputs.geotag_dump)
    return quality.constraint_violations(d.inputs.dump_pages, d.inputs.dump_revisions, parsed)
