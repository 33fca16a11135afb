"""Minimum-cost repair of conversation structure.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs. Roles are
identified by their first letter. A turn is labelled with the first fault that applies: *blank* (whitespace only),
*duplicate* (same role and text as an earlier turn) or *truncated* (does not end in ``.``, ``!`` or ``?``).

Keeping a turn costs 0, or 1 if it is truncated. Changing its role adds 2, inserting an empty turn costs 2, and
deleting a turn costs 3. Blank and duplicate turns must be deleted. ``edit_search`` finds the optimal edit sequence,
breaking ties by the ASCII order of the edits' initials.

Text stays in the JVM; the search receives only a role code and a fault code per turn. Long conversations are split
into chunks. Tasks compute each chunk's transition costs between all pairs of states, and only those costs are
aggregated per conversation to select the optimal path.

Turns are ordered by ``turn`` (nulls first), then by role and text, so a repeated row is a duplicate. A null role or
text is treated as empty, text is compared in full regardless of length, and rows with a null ``conv_id`` form one
conversation. Other columns are ignored. Empty input produces an empty result.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.llm import edit_search
from fitmill.llm.columns import map_values, with_column_evaluated_once
from fitmill.llm.conversations import (
    TURNS_PER_CHUNK,
    clean_turns,
    chunk_conversations,
    join_chunks,
)
from fitmill.storage import materialise

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
SEARCH_CACHE_SIZE = 2**12
_ILLEGAL_TRANSITION_PATTERN = "(?!su|ua|au).(?=.)"
_REPAIR_TYPE = (
    "struct<cost: long, audit: string, stays: array<struct<index: int, role: string>>>"
)


def repair_conversations(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``piece`` with the repaired ``turns``, ``audit`` and ``COUNT_COLUMNS``.

    ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions, both before the repair.
    ``last`` marks a conversation's final chunk. ``conversations_df`` may include ids with no turns, which are valid.
    The chunk size does not affect the repair.
    """
    short_df, long_df = chunk_conversations(
        clean_turns(turns_df), conversations_df, piece_turns
    )
    short_df = with_column_evaluated_once(
        short_df, "said", F.transform("turns", lambda turn: turn.dropFields("turn"))
    )
    chunks_df = _with_diagnostics(
        short_df, lambda index: F.array_position("said", F.get("said", index)) > index
    ).drop("said")
    chunks_df = chunks_df.withColumns(
        {"entry": F.lit(edit_search.START), "goal": F.lit(edit_search.END)}
    )
    chunks_df = chunks_df.withColumn(
        "before", F.lit(None).cast("struct<turn: long, initial: string>")
    )
    if long_df is not None:
        chunks_df = chunks_df.unionByName(
            join_chunks(long_df, _resolve_chunk_states(long_df))
        )

    def build_repaired_turn(turn_ref: Column) -> Column:
        original = F.get("turns", turn_ref["index"])
        role = F.coalesce(turn_ref["role"], original["role"])
        text = F.coalesce(original["text"], F.lit(""))
        return F.struct(
            original["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    search_args = F.struct("initials", "faults", "entry", "goal")
    turn_numbers = F.array_compact(F.array_union(F.array("before.turn"), "turns.turn"))
    gap_count = F.try_subtract(
        F.array_max(turn_numbers) - (F.size(turn_numbers) - 1),
        F.array_min(turn_numbers),
    )
    illegal_count = F.regexp_count(
        F.concat_ws("", "before.initial", "initials"),
        F.lit(_ILLEGAL_TRANSITION_PATTERN),
    )
    return with_column_evaluated_once(
        chunks_df, "found", map_values(search_args, _prepare_search, _REPAIR_TYPE)
    ).select(
        *("conv_id", "piece", "last"),
        F.when(F.size(turn_numbers) > 0, gap_count).otherwise(0).alias("gaps"),
        *(
            F.regexp_count("faults", F.lit(fault[0])).cast("long").alias(fault)
            for fault in FAULTS
        ),
        illegal_count.cast("long").alias("illegal"),
        *("found.cost", "found.audit"),
        F.transform("found.stays", build_repaired_turn).alias("turns"),
    )


def explode_repaired_turns(chunks_df: DataFrame) -> DataFrame:
    """Return one row per repaired turn. ``piece`` and ``place`` give the order; inserted turns have a null ``turn``."""
    exploded_df = chunks_df.select(
        "conv_id", "piece", F.posexplode("turns").alias("place", "repaired")
    )
    return exploded_df.select("conv_id", "piece", "place", "repaired.*")


def conversation_aggregates() -> list[Column]:
    """Return aggregates that sum ``COUNT_COLUMNS`` and concatenate ``audit`` across a conversation's chunks."""
    audits = F.sort_array(F.collect_list(F.struct("piece", "audit")))["audit"]
    return [
        *(F.try_sum(name).alias(name) for name in COUNT_COLUMNS),
        F.array_join(audits, "").alias("audit"),
    ]


def _with_diagnostics(
    chunks_df: DataFrame, is_first_occurrence: Callable[[Column], Column]
) -> DataFrame:
    """Add ``initials`` and ``faults``. ``is_first_occurrence`` takes a turn index and is false for duplicates."""

    def get_role_code(turn: Column) -> Column:
        initial = F.substring(turn["role"], 1, 1)
        return F.when(initial.isin(*"sua"), initial).otherwise("x")

    def get_fault_code(turn: Column, index: Column) -> Column:
        text = F.rtrim(turn["text"], F.lit(" \t\n\v\f\r"))
        is_complete = F.substring(text, -1, 1).isin(*".!?")
        return (
            F.when(text == "", "b")
            .when(~is_first_occurrence(index), "d")
            .when(is_complete, "-")
            .otherwise("t")
        )

    code_arrays = {
        "initials": F.transform("turns", get_role_code),
        "faults": F.transform("turns", get_fault_code),
    }
    return chunks_df.withColumns(
        {name: F.array_join(codes, "") for name, codes in code_arrays.items()}
    )


def _resolve_chunk_states(chunks_df: DataFrame) -> DataFrame:
    """Return the diagnostics, entry and goal states, and preceding turn for each chunk of a long conversation."""
    turns_df = chunks_df.select(
        "conv_id", "piece", F.posexplode("turns").alias("index", "said")
    )
    first_occurrences_df = turns_df.groupBy(
        "conv_id", "said.role", F.unhex(F.sha2("said.text", 256))
    ).agg(F.min(F.struct("piece", "index")).alias("first"))
    first_indices_df = first_occurrences_df.groupBy("conv_id", "first.piece").agg(
        F.collect_list("first.index").alias("new")
    )
    diagnostics_df = _with_diagnostics(
        join_chunks(chunks_df, first_indices_df),
        lambda index: F.array_contains("new", index).eqNullSafe(True),
    )

    def compute_chunk_costs(chunk: dict) -> list[tuple[int, int, int]]:
        return edit_search.compute_transition_costs(**chunk)

    costs = map_values(
        F.struct("initials", "faults", "last"),
        lambda: compute_chunk_costs,
        "array<array<int>>",
    )
    last_turn = F.struct(
        F.element_at("turns.turn", -1).alias("turn"),
        F.substring("initials", -1, 1).alias("initial"),
    )
    codes_df = diagnostics_df.select(
        "conv_id", "piece", "last", "initials", "faults", last_turn.alias("ending")
    )
    num_partitions = int(
        chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    costs_df = materialise(
        codes_df.repartition(num_partitions, "conv_id", "piece")
        .withColumn("ways", costs)
        .drop("last")
    )

    sorted_costs_df = costs_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("piece", "ways"))).alias("all")
    )
    best_path = map_values(
        F.col("all.ways"),
        lambda: edit_search.route,
        "array<struct<entry: int, goal: int>>",
    )
    states_df = sorted_costs_df.select(
        "conv_id", F.posexplode(best_path).alias("piece", "leg")
    )
    resolved_df = join_chunks(
        costs_df, states_df.select("conv_id", F.col("piece").cast("long"), "leg.*")
    )
    previous_turn = F.lag("ending").over(Window.partitionBy("conv_id").orderBy("piece"))
    return resolved_df.withColumn("before", previous_turn).drop("ending", "ways")


def _prepare_search() -> Callable[[dict], tuple]:
    @lru_cache(SEARCH_CACHE_SIZE)
    def search(initials: str, faults: str, entry: int, goal: int) -> tuple:
        best = edit_search.find_min_cost_edits(initials, faults, entry, goal)
        return (
            best.cost,
            best.audit,
            edit_search.replay_edits(initials, best.audit, entry),
        )

    return lambda search_args: search(**search_args)
