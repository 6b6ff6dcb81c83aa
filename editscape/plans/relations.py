"""The relations derived from one dataset folder, built lazily and shared.

``WikiData`` wires the operators together the way the load does: history ->
revisions with countries -> article views and page statistics; geotag dump ->
geotags -> chosen tags -> country, province and hexagon placement; history ->
controversy scores.  Each attribute is a lazy DataFrame; nothing runs until a
caller acts on one.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from editscape.operators import controversy, geotags, rollups, spatial
from editscape.operators.geoip import attach_countries
from editscape.operators.ordered import BLOCK
from editscape.operators.revisions import (
    REVISION_COLUMNS,
    article_anon_revisions,
    article_revisions,
    number_texts,
    page_stats,
    revision_history,
)
from editscape.session import stored, task_count
from editscape.sources.boundaries import country_code_patches, layer, load_boundary_layers
from editscape.sources.geotag_dump import load_geotags, read_tuples
from editscape.sources.tables import Inputs


class WikiData:
    """Derived relations of the dataset folder ``root``, or of ``inputs`` that hold the same tables."""

    def __init__(self, spark: SparkSession, root: str | None = None, controversy_block: int = BLOCK, inputs=None):
        self.spark = spark
        self.inputs = inputs or Inputs(spark, root)
        self.controversy_block = controversy_block
        self._kept: DataFrame | None = None
        self._tuples: DataFrame | None = None

    def keep_history(self) -> DataFrame:
        """Write the history to the shared checkpoint folder, once; relations first asked for later start from there.

        For jobs that need the history more than once: its copies are dropped and its pages joined a single time.
        Revisions of a page lie next to each other, in document order, so that later steps can sum them up before moving them.
        Their texts are numbered within the page (``number_texts``) instead of carrying hashes. What is returned also
        tells which text each revision replaced; ``history`` leaves that out, so that it may be cut anywhere.
        """
        if self._kept is None:
            self._kept = stored(number_texts(self.history).sortWithinPartitions("wiki", "page", "seq"), "history")
            self.history = self._kept.drop("replaced")
        return self._kept

    def keep_geotag_tuples(self) -> DataFrame:
        """Write the tuples of the geotag dumps to the shared checkpoint folder, once; geotags first asked for later start from there.

        Cutting dump lines into typed fields is most of the work on geotags, and a load needs them three times.
        """
        if self._tuples is None:
            self._tuples = stored(read_tuples(self.inputs.geotag_dump), "geotag-tuples")
        return self._tuples

    # revisions -----------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        """The history relation, lazy: every job reads only the columns it needs, from the files as they are now."""
        revisions = self.inputs.dump_revisions
        return revision_history(self.inputs.dump_pages, revisions, task_count(revisions))

    @cached_property
    def revisions(self) -> DataFrame:
        """The stored revisions table: one row per distinct revision, with editor country."""
        return attach_countries(self.history, self.inputs.ip_blocks).select(*REVISION_COLUMNS)

    @cached_property
    def article_revisions(self) -> DataFrame:
        return article_revisions(self.revisions)

    @cached_property
    def article_anon_revisions(self) -> DataFrame:
        return article_anon_revisions(self.article_revisions)

    @cached_property
    def page_stats(self) -> DataFrame:
        """Page statistics; they need no editor countries, so they skip the IP lookup."""
        return page_stats(self.history)

    @cached_property
    def article_anon_edits(self) -> DataFrame:
        return rollups.article_anon_edits(self.article_revisions)

    # geotags and placement -------------------------------------------------
    @cached_property
    def geo_tags(self) -> DataFrame:
        return load_geotags(self.inputs.geotag_dump if self._tuples is None else self._tuples)

    @cached_property
    def article_geotags(self) -> DataFrame:
        articles = self.history.where("ns = 0").select("wiki", "page")
        return geotags.article_geotags(self.geo_tags, articles)

    @cached_property
    def article_geotag_primary(self) -> DataFrame:
        return geotags.article_geotag_primary(self.article_geotags)

    @cached_property
    def layers(self) -> DataFrame:
        """The four polygon layers, a fixed-size dimension that does not grow with the edit history."""
        return load_boundary_layers(self.inputs.boundaries, country_code_patches(self.spark))

    def layer(self, name: str) -> DataFrame:
        return layer(self.layers, name)

    def placement(self, layer_name: str) -> DataFrame:
        """wiki, page, gid of chosen article tags strictly inside records of a layer."""
        return spatial.points_in_polygons(self.article_geotag_primary, self.layer(layer_name), ["wiki", "page"])

    @cached_property
    def article_country(self) -> DataFrame:
        return self.placement("countries")

    @cached_property
    def article_province(self) -> DataFrame:
        return self.placement("provinces")

    @cached_property
    def wiki_geotag_counts(self) -> DataFrame:
        return rollups.wiki_geotag_counts(self.article_geotag_primary)

    # controversy -------------------------------------------------------------
    @cached_property
    def controversy(self) -> controversy.Controversy:
        """Revert relations, each built when first asked for."""
        return controversy.Controversy(self.keep_history(), self.controversy_block)

    @cached_property
    def page_controversy(self) -> DataFrame:
        return controversy.page_controversy(self.inputs.dump_pages, self.keep_history(), block=self.controversy_block)
