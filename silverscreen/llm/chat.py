"""Format conversations as training texts with a loss mask, and parse them back, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, separated by a marker:

    <turn>user<text>Hello.<more>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Inside roles and texts, a marker's `<` is escaped as `&lt;` to prevent turn injection. An `&` that could be mistaken
for an escape sequence is escaped as `&amp;`. All other characters are unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverscreen.functions.arrays import extract_spans, index_range, last, prefix_scan
from silverscreen.functions.sharing import evaluate_once
from silverscreen.llm.batches import sanitised_text
from silverscreen.operators.joins import semi_join_null_safe
from silverscreen.staging import written

OPEN = "<turn>"
TEXT = "<text>"
MORE = "<more>"
CLOSE = "</turn>\n"
TRAINED_ROLE = "assistant"
MAX_TURNS = 2048
# A turn larger than this counts towards MAX_TURNS once per TURN_BYTES bytes, rounded up.
TURN_BYTES = 8192
TURN_ORDER = ("turn", "role", "text")


def format_conversations(
    turns_df: DataFrame, trained_role: str = TRAINED_ROLE, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

    Returns `conv_id`, `piece`, `is_whole`, the formatted `text`, and `loss_spans`: the `start` and exclusive `end`, in
    code points, of each text of the trained role. Each conversation produces one row unless it exceeds `max_turns`
    turns. Longer ones are split into chunks of that size, regardless of turn numbering, and formatted in separate
    tasks. `piece` numbers the chunks in ascending order, and no turn is dropped or split.

    Null roles and texts are treated as empty, and null ids as a single conversation. Turns are sorted by number, nulls
    first, then by role and text. Duplicate rows are preserved.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    chunked_df = _split_long_conversations(
        turns_df.select(
            "conv_id", "turn", role.alias("role"), sanitised_text().alias("text")
        ),
        max_turns,
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*TURN_ORDER)))
    grouped_df = chunked_df.groupBy("conv_id", "piece", "is_whole").agg(
        sorted_turns.alias("turns")
    )
    parts_df = grouped_df.withColumn(
        "parts", _format_turns(_merge_same_role(F.col("turns")), trained_role)
    )
    parts = F.col("parts")
    text = F.array_join(
        F.transform(
            parts, lambda part: F.concat(part["head"], part["body"], part["tail"])
        ),
        "",
    )
    return parts_df.select(
        "conv_id",
        "piece",
        "is_whole",
        text.alias("text"),
        _loss_spans(parts).alias("loss_spans"),
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted text into the `role` and `text` of each original turn."""

    def split_turns(fields: Column) -> Column:
        role = unescaped(fields[0]).alias("role")
        return F.transform(
            F.split(fields[1], MORE),
            lambda text: F.struct(role, unescaped(text).alias("text")),
        )

    def parse_block(block: Column) -> Column:
        return evaluate_once(
            F.split(F.substr(block, F.lit(len(OPEN) + 1)), TEXT), split_turns
        )

    return F.flatten(
        F.transform(F.array_remove(F.split(formatted_text, CLOSE), ""), parse_block)
    )


def extract_trained_text(formatted_text: Column, loss_spans: Column) -> Column:
    """Unescape the text in each loss span and concatenate the results without a separator."""
    return F.array_join(
        F.transform(extract_spans(formatted_text, loss_spans), unescaped), ""
    )


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and digests for each formatted conversation, for reconciliation against its source.

    `turns_sha256` hashes each turn as role, newline, text, newline; `loss_sha256` hashes the text in the loss spans.
    Partial SHA-256 digests can't be merged, so all chunks of a split conversation are shuffled to one task here.
    """
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "loss": extract_trained_text(F.col("text"), F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )

    def to_partial(content: Column) -> Column:
        return F.struct(
            "piece",
            F.when(F.col("is_whole"), F.sha2(content, 256))
            .otherwise(content)
            .alias("content"),
        )

    def aggregate_digest(partial_col: str) -> Column:
        concatenated = F.array_join(
            F.sort_array(F.collect_list(partial_col))["content"], ""
        )
        return F.when(F.col("is_whole"), concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    partials_df = parsed_df.withColumns(
        {
            "turn_share": to_partial(F.array_join(lines, "")),
            "loss_share": to_partial(F.col("loss")),
        }
    )
    digests_df = partials_df.groupBy("conv_id", "is_whole").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_digest("turn_share").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        aggregate_digest("loss_share").alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return digests_df.drop("is_whole")


def escape_markers(text: Column) -> Column:
    """Escape any chat template markers in the text."""
    marker_pattern = "|".join(
        marker.strip().removeprefix("<") for marker in (OPEN, TEXT, MORE, CLOSE)
    )
    return F.regexp_replace(
        F.regexp_replace(text, "&(?=lt;|amp;)", "&amp;"),
        f"<(?={marker_pattern})",
        "&lt;",
    )


def unescaped(text: Column) -> Column:
    """Reverse the escaping applied by `escape_markers`."""
    return F.replace(
        F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )


def _split_long_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Assign turns to chunks by adding `piece` and `is_whole`. Only the turns of long conversations are shuffled."""
    weights_df = turns_df.groupBy("conv_id").agg(F.sum(_turn_weight()).alias("weight"))
    oversized_df = written(
        weights_df.filter(F.col("weight") > max_turns).select("conv_id")
    )
    unsplit_columns = {"piece": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    if oversized_df.isEmpty():
        return turns_df.withColumns(unsplit_columns)
    offsets_df = _with_turn_offsets(semi_join_null_safe(turns_df, oversized_df))
    chunked_df = offsets_df.withColumns(
        {"piece": F.floor(F.col("place") / max_turns), "is_whole": F.lit(False)}
    ).drop("place")
    return (
        semi_join_null_safe(turns_df, oversized_df, "anti")
        .withColumns(unsplit_columns)
        .unionByName(chunked_df)
    )


def _with_turn_offsets(turns_df: DataFrame) -> DataFrame:
    """Add `place`, the cumulative weight of a conversation's preceding turns, without shuffling it into one task.

    Duplicates are collapsed into one row with a count. The rows are then range-partitioned, and each partition's
    running sum is offset by the total of the preceding partitions.
    """
    deduplicated_df = turns_df.groupBy("conv_id", *TURN_ORDER).agg(
        F.count("*").alias("copies")
    )
    # Using a struct as the join key makes the join null-safe for `conv_id`.
    partition_key = F.struct("conv_id", F.spark_partition_id().alias("slice"))
    partitioned_df = written(
        deduplicated_df.repartitionByRange("conv_id", *TURN_ORDER).withColumn(
            "stretch", partition_key
        )
    )

    copies, total = F.col("copies"), F.col("total")
    weight = copies * _turn_weight()
    conversation_window = Window.partitionBy("stretch.conv_id").orderBy("stretch.slice")
    totals_df = partitioned_df.groupBy("stretch").agg(F.sum(weight).alias("total"))
    offsets_df = totals_df.select(
        "stretch", (F.sum(total).over(conversation_window) - total).alias("offset")
    )
    partition_window = (
        Window.partitionBy("stretch")
        .orderBy(*TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts_df = partitioned_df.join(offsets_df, "stretch").withColumn(
        "start", F.col("offset") + F.sum(weight).over(partition_window) - weight
    )

    # Restore duplicates in blocks so that array size stays bounded regardless of the duplicate count.
    blocks_df = starts_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(MAX_TURNS)))
    )
    exploded_df = blocks_df.withColumn(
        "no",
        F.explode(F.sequence("first", F.least(F.col("first") + MAX_TURNS, copies) - 1)),
    )
    return exploded_df.select(
        *turns_df.columns,
        (F.col("start") + F.col("no") * _turn_weight()).alias("place"),
    )


def _turn_weight() -> Column:
    return F.greatest(F.ceil(F.octet_length("text") / TURN_BYTES), F.lit(1))


def _merge_same_role(turns: Column) -> Column:
    """Group sorted turns into blocks, each an array of consecutive turns with the same role."""

    def update_starts(starts: Column, i: Column) -> Column:
        return F.when(
            turns[i]["role"] == turns[last(starts)]["role"], starts
        ).otherwise(F.array_append(starts, i))

    def build_blocks(starts: Column) -> Column:
        ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(turns))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.transform(
                F.sequence(start, end - 1), lambda i: turns[i]
            ),
        )

    return F.aggregate(
        index_range(F.size(turns)), F.array(F.lit(0)), update_starts, build_blocks
    )


def _format_turns(blocks: Column, trained_role: str) -> Column:
    """Build a struct per turn with its escaped text (`body`), surrounding markers (`head`, `tail`) and `is_trained`."""

    def format_turn(block: Column, turn: Column, i: Column) -> Column:
        return F.struct(
            F.when(
                i == 0, F.concat(F.lit(OPEN), escape_markers(turn["role"]), F.lit(TEXT))
            )
            .otherwise(MORE)
            .alias("head"),
            escape_markers(turn["text"]).alias("body"),
            F.when(i == F.size(block) - 1, CLOSE).otherwise("").alias("tail"),
            (turn["role"] == trained_role).alias("is_trained"),
        )

    return F.flatten(
        F.transform(
            blocks,
            lambda block: F.transform(
                block, lambda turn, i: format_turn(block, turn, i)
            ),
        )
    )


def _loss_spans(parts: Column) -> Column:
    def to_span(part: Column, offset: Column) -> Column:
        start = offset + F.length(part["head"])
        return F.when(
            part["is_trained"],
            F.struct(
                start.alias("start"), (start + F.length(part["body"])).alias("end")
            ),
        )

    lengths = F.transform(
        parts,
        lambda part: F.length(part["head"])
        + F.length(part["body"])
        + F.length(part["tail"]),
    )
    spans = evaluate_once(
        prefix_scan(lengths),
        lambda offsets: F.transform(parts, lambda part, i: to_span(part, offsets[i])),
    )
    return F.array_compact(spans)
