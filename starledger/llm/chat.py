"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as ``<turn>ROLE<body>CONTENT</turn>`` followed by a newline. Parts are
rendered in order: text is inlined, while an image, audio clip or document becomes a placeholder
whose URI and expanded token count are recorded separately. Any text that could be mistaken for a
control token is escaped, so that turns can always be parsed back.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.ordering import running_totals
from starledger.runtime import get_shuffle_partitions
from starledger.sources.scratch import Workspace

PARTS_TYPE = (
    "array<struct<"
    "type string, text string, uri string, width int, height int, seconds double, pages int>>"
)
ATTACHMENT_TYPES = ("image", "audio", "document")

_TURN = "<turn>"
_BODY = "<body>"
_END = "</turn>\n"

_TURN_ORDER = ("turn", "role", "parts")

# Match the start of an escape sequence or control token, even one the next part could complete.
_AMPERSAND_ESCAPE_PATTERN = r"&(?=amp;|lt;|[a-z]{0,3}\z)"
_BRACKET_ESCAPE_PATTERN = (
    rf"<(?=/?(?:turn|body|{'|'.join(ATTACHMENT_TYPES)}|[a-z]{{0,8}}\z))"
)


def escape(text: Column) -> Column:
    """Escape control tokens, leaving unambiguous ``&`` and ``<`` as is. Null becomes empty."""
    text = F.regexp_replace(
        F.coalesce(text, F.lit("")), _AMPERSAND_ESCAPE_PATTERN, "&amp;"
    )
    return F.regexp_replace(text, _BRACKET_ESCAPE_PATTERN, "&lt;")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.replace(
        F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )


class PartVisitor(ABC):
    """Builds a column expression for a content part, with one method per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the type of ``part``, treating null or unknown types as text."""
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a text part with a ``text`` field."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit an image part with a ``uri``, and a ``width`` and ``height`` in pixels."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit an audio part with a ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a document part with a ``uri`` and ``pages``."""


class _PartRenderer(PartVisitor):
    """Renders a content part as escaped text or a placeholder."""

    def text(self, part: Column) -> Column:
        return escape(part["text"])

    def image(self, part: Column) -> Column:
        return F.lit("<image/>")

    def audio(self, part: Column) -> Column:
        return F.lit("<audio/>")

    def document(self, part: Column) -> Column:
        return F.lit("<document/>")


@dataclass(frozen=True)
class TokenCosts(PartVisitor):
    """Computes the expanded token count of a placeholder. A missing size defaults to one unit."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return F.lit(0).cast("long")

    def image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return patch_cols * patch_rows

    def audio(self, part: Column) -> Column:
        return _ceil_units(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _ceil_units(part["pages"]) * self.tokens_per_page


def _ceil_units(amount: Column) -> Column:
    return F.greatest(F.ceil(amount).try_cast("int"), F.lit(1)).cast("long")


def text_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5)).cast(PARTS_TYPE)


def format_conversations(
    turns: DataFrame,
    costs: PartVisitor = TokenCosts(),
    *,
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
    rows_per_section: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (``PARTS_TYPE``) as text.

    Turns are bucketed into segments by turn number, so that a very long conversation is spread
    over multiple values and tasks. Segments that are oversized because of duplicate, null or
    negative turn numbers are split further into sections. Concatenating the output by segment and
    section gives the full conversation.

    Every row is a turn, including duplicates. Rows are ordered by ``turn`` (nulls first), then by
    role and content. A null role, text or parts array is treated as empty, and rows with a null
    ``conv_id`` form one conversation.

    Returns:
        One row per ``conv_id``, ``segment`` and ``section``, with: the segment's ``n_sections``;
        the ``formatted`` text; ``loss_spans``, the zero-based ``offset`` and ``length`` in code
        points of each text part of ``trained_role``; ``attachments``, the ``offset``, ``type``,
        ``uri`` and ``n_tokens`` of each placeholder in order; and ``attachment_tokens``, the sum
        of ``n_tokens``.
    """
    if min(turns_per_segment, rows_per_section) < 1:
        raise ValueError("Segments and sections need room for at least one turn")
    section_keys = ["conv_id", "segment", "section", "n_sections"]
    segmented_df = turns.selectExpr(
        "conv_id", f"greatest(turn, 0) div {turns_per_segment} AS segment", *_TURN_ORDER
    )
    segmented_df = _with_sections(segmented_df, rows_per_section)
    section_window = Window.partitionBy(*section_keys)
    row_number = F.row_number().over(section_window.orderBy(*_TURN_ORDER))
    fragments_df = segmented_df.withColumn("number", row_number).select(
        *section_keys,
        "number",
        F.posexplode(_render_turn(costs, trained_role)).alias("index", "piece"),
    )

    length = F.length("piece.text")
    cumulative_window = section_window.orderBy("number", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offset = (
        (F.sum(length).over(cumulative_window) - length).cast("int").alias("offset")
    )
    spans_df = fragments_df.where(length > 0).select(
        *section_keys, offset, length.alias("length"), "piece.*"
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("offset", *fields)))
        )

    is_attachment = F.col("type").isin(*ATTACHMENT_TYPES)
    return spans_df.groupBy(*section_keys).agg(
        F.array_join(collect_sorted(F.lit(True), "text")["text"], "").alias(
            "formatted"
        ),
        collect_sorted(F.col("is_trained"), "length").alias("loss_spans"),
        collect_sorted(is_attachment, "type", "uri", "n_tokens").alias("attachments"),
        F.sum("n_tokens").alias("attachment_tokens"),
    )


def _with_sections(df: DataFrame, max_rows: int) -> DataFrame:
    """Split segments into sections of up to ``max_rows``, adding ``section`` and ``n_sections``."""
    section_defaults = {"section": F.expr("0L"), "n_sections": F.expr("1L")}
    # A struct join key makes the join null-safe on conv_id.
    keyed_df = df.select(F.struct("conv_id", "segment").alias("place"), *_TURN_ORDER)
    with Workspace(df.sparkSession) as workspace:
        oversized_df = (
            df.groupBy("conv_id", "segment").count().where(F.col("count") > max_rows)
        )
        skewed_keys_df = workspace.store_narrow(
            oversized_df.selectExpr("struct(conv_id, segment) AS place")
        )
        if skewed_keys_df.isEmpty():
            return df.withColumns(section_defaults)
        non_skewed_df = keyed_df.join(
            workspace.keep(skewed_keys_df), "place", "left_anti"
        ).withColumns(section_defaults)
        counts_df = _count_per_section(
            keyed_df.join(skewed_keys_df, "place", "left_semi"), max_rows, workspace
        )
        workspace.keep(counts_df)
    repartitioned_df = counts_df.repartition(
        get_shuffle_partitions(df.sparkSession), "place", "section"
    )
    exploded_df = repartitioned_df.withColumn(
        "count", F.explode(F.sequence(F.lit(1), "count"))
    ).drop("count")
    return non_skewed_df.unionByName(exploded_df).select(
        "place.*", *section_defaults, *_TURN_ORDER
    )


def _count_per_section(
    keyed_df: DataFrame, max_rows: int, workspace: Workspace
) -> DataFrame:
    """Return each distinct row with its occurrence ``count`` in every ``section`` it appears in.

    Rows are numbered per range partition and duplicates are collapsed into counts, so no single
    task processes an entire segment.
    """
    distinct_df = workspace.store(keyed_df.groupBy(keyed_df.columns).count())
    cumulative_df = running_totals(distinct_df, F.struct(*keyed_df.columns), ["count"])
    segments_df = cumulative_df.groupBy("place").agg(
        F.expr("min(running_count - count) AS base"),
        F.expr(f"(sum(count) - 1) div {max_rows} + 1 AS n_sections"),
    )
    overlap = f"least(stop, (section + 1) * {max_rows}) - greatest(start, section * {max_rows})"
    return workspace.store(
        cumulative_df.join(workspace.store_narrow(segments_df), "place")
        .selectExpr(
            "*", "running_count - count - base AS start", "running_count - base AS stop"
        )
        .selectExpr(
            "*",
            f"explode(sequence(start div {max_rows}, (stop - 1) div {max_rows})) section",
        )
        .selectExpr(*keyed_df.columns, "section", "n_sections", f"{overlap} AS count")
    )


def _render_turn(costs: PartVisitor, trained_role: str) -> Column:
    """Render a turn as an array of fragments: the header, each content part and the end tag."""

    def build_fragment(text: Column, **fields: Column) -> Column:
        defaults = {"type": None, "uri": None, "n_tokens": 0, "is_trained": False}
        field_cols = [
            F.lit(value).alias(name) for name, value in (defaults | fields).items()
        ]
        return F.struct(text.alias("text"), *field_cols)

    def render_part(part: Column) -> Column:
        is_text = part["type"].isNull() | ~part["type"].isin(*ATTACHMENT_TYPES)
        return build_fragment(
            _PartRenderer().visit(part),
            type=part["type"],
            uri=part["uri"],
            n_tokens=costs.visit(part),
            is_trained=is_text & (F.col("role") == trained_role),
        )

    header = build_fragment(F.concat(F.lit(_TURN), escape(F.col("role")), F.lit(_BODY)))
    content = F.coalesce(F.transform("parts", render_part), F.array())
    return F.concat(F.array(header), content, F.array(build_fragment(F.lit(_END))))


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, _BODY, 1), F.lit(len(_TURN) + 1))
        text = F.substring_index(turn, _BODY, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _END), ""), parse_turn)


def extract_loss_text(formatted: Column | str, spans: Column | str) -> Column:
    """Extract, unescape and concatenate the text spans covered by the loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substring(formatted, span["offset"] + 1, span["length"]))

    return F.array_join(F.transform(spans, extract_span), "")
