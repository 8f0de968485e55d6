"""Format conversations as training text using a finite-state machine defined by a chat template.

The machine starts in ``START_STATE``, and each turn moves it to the state named by the turn's role. A transition
emits the role's markers and the turn's text as segments, each with a loss flag. Invalid transitions are applied
and flagged, so a bad turn neither drops text nor masks later errors. Because the state depends only on the
previous role, long conversations are processed in independent blocks.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby, permutations
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stageflow.functions.rows import any_of, stack
from stageflow.llm.tables import sanitize_text
from stageflow.schemas import BIGINT, BOOLEAN, TEXT, build_schema

START_STATE = None
BLOCK_TURNS = 1024
UNNUMBERED_BLOCK = 2**63 - 1
ROWS_PER_BATCH = 500


@dataclass(frozen=True)
class Role:
    """A role's state: its markers, valid previous states, loss flag, and whether it can end a conversation."""

    opening: str
    closing: str
    follows: tuple[str | None, ...]
    loss: bool = False
    accepting: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions and the reserved ``control_strings`` that prefix their markers and must be escaped in text.

    An unknown role is rendered as ``unlisted[0]``, its name, ``unlisted[1]``, its text and ``unlisted[2]``.
    With ``closing_loss``, a turn that is included in the loss has its closing marker included too.

    Escaping inserts a backslash after the first character of each control string, including any that already
    look escaped. All other text is unchanged, and ``unescape`` restores the original exactly.
    """

    control_strings: tuple[str, ...]
    roles: Mapping[str, Role]
    unlisted: tuple[str, str, str]
    begin: str = ""
    closing_loss: bool = False

    def __post_init__(self):
        openings = [self.unlisted[0], *(role.opening for role in self.roles.values())]
        markers = [
            *openings,
            *self.unlisted,
            *(role.closing for role in self.roles.values()),
        ]
        reserved_chars = {"\\", *(control[0] for control in self.control_strings)}
        if any(
            len(control) < 2 or reserved_chars & set(control[1:])
            for control in self.control_strings
        ):
            raise ValueError(
                "a control string needs two characters, and no other may start inside it"
            )
        if not all(marker.startswith(self.control_strings) for marker in markers):
            raise ValueError("every marker must start with a control string")
        if any(
            marker.startswith(prefix) for marker, prefix in permutations(openings, 2)
        ):
            raise ValueError("no opening marker may start with another")

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return F.regexp_replace(text, self._escape_places(""), r"\\")

    def unescape(self, text: str) -> str:
        """Restore escaped text to its original form."""
        return re.sub(self._escape_places(r"\\"), "", text) if "\\" in text else text

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in a formatted conversation."""
        role_by_opening = {role.opening: name for name, role in self.roles.items()}
        name_prefix, name_suffix, unlisted_closing = map(re.escape, self.unlisted)
        openings = "|".join(map(re.escape, role_by_opening))
        closings = "|".join(
            [
                unlisted_closing,
                *(re.escape(role.closing) for role in self.roles.values()),
            ]
        )
        turn_pattern = (
            f"(?s)(?:({openings})|{name_prefix}(.*?){name_suffix})(.*?)(?:{closings})"
        )
        for opening, name, text in re.findall(turn_pattern, formatted):
            yield (
                role_by_opening[opening] if opening else self.unescape(name)
            ), self.unescape(text)

    def _escape_places(self, pattern: str) -> str:
        """Build a regex, valid in both Java and Python, that matches ``pattern`` at each escape position."""
        control_parts = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in self.control_strings
        ]
        return "|".join(
            rf"(?<={first}){pattern}(?=\\*{rest})" for first, rest in control_parts
        )


INSTRUCT = ChatTemplate(
    control_strings=(
        *("<s>", "</s>", "[SYS]", "[/SYS]", "[INST]", "[/INST]", "[ANSWER]"),
        *("[TOOL]", "[/TOOL]", "[ROLE]", "[TEXT]", "[/ROLE]"),
    ),
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", follows=(START_STATE,)),
        "user": Role("[INST]", "[/INST]", follows=(START_STATE, "system", "assistant")),
        "assistant": Role(
            "[ANSWER]", "</s>", follows=("user", "tool"), loss=True, accepting=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    },
    unlisted=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Apply the template to each conversation, returning one row per segment with its ``text`` and ``loss`` flag.

    Segment order within a conversation is given by ``block``, ``place`` and ``segment``. ``in_order`` indicates
    whether the turn was a valid transition, and ``accepting`` whether it led to an accepting state.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Null text is treated as empty,
    and a null role as an unknown role with an empty name. Duplicate rows are separate turns, and rows with a null
    ``conv_id`` form one conversation. Text is never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    block = F.coalesce(
        F.floor(F.col("turn") / block_turns), F.lit(UNNUMBERED_BLOCK)
    ).alias("block")
    sanitized_columns = [sanitize_text(name).alias(name) for name in ("role", "text")]
    states = _with_state(turns.select("conv_id", block, "turn", *sanitized_columns))
    role, state = F.col("role"), F.col("state")

    role_cases = [
        F.when(role == name, _transition_segments(spec, spec.opening))
        for name, spec in template.roles.items()
    ]
    name_prefix, name_suffix, closing = template.unlisted
    unlisted_opening = F.concat(
        F.lit(name_prefix), template.escape(role), F.lit(name_suffix)
    )
    transition = F.coalesce(
        *role_cases,
        _transition_segments(Role(name_prefix, closing, follows=()), unlisted_opening),
    ).alias("taken")
    opening = F.concat(
        F.when(state.isNull(), template.begin).otherwise(""), "taken.opening"
    )
    segments = [
        {"segment": 0, "text": opening, "loss": False},
        {"segment": 1, "text": F.col("escaped"), "loss": F.col("taken.loss")},
        {
            "segment": 2,
            "text": F.col("taken.closing"),
            "loss": F.col("taken.loss") & template.closing_loss,
        },
    ]
    transitions = states.select(
        "conv_id",
        "block",
        "place",
        state,
        transition,
        template.escape(F.col("text")).alias("escaped"),
    )
    return transitions.select(
        "conv_id",
        "block",
        "place",
        stack(segments),
        "taken.in_order",
        "taken.accepting",
    )


def render_conversations(
    segments: DataFrame, part_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Concatenate segments into a conversation's ``text``, with the character ranges to train on as ``loss_spans``.

    To bound row size, conversations longer than a block or ``part_turns`` are split into rows ordered by ``part``.
    Each row indicates whether all its turns are ``in_order`` and whether the last one is ``accepting``.
    """
    parts = segments.withColumn("stretch", F.floor((F.col("place") - 1) / part_turns))
    part_window = Window.partitionBy("conv_id", "block", "stretch").orderBy(
        "place", "segment"
    )
    end = F.sum(F.length("text")).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_spans = parts.withColumn(
        "span", F.struct((end - F.length("text")).alias("start"), end.alias("end"))
    )
    rendered = with_spans.groupBy("conv_id", "block", "stretch").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("span", "text")))["text"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("loss"), F.col("span")))).alias(
            "loss_spans"
        ),
        F.bool_and("in_order").alias("in_order"),
        F.max_by("accepting", "place").alias("accepting"),
    )
    part = F.struct("block", "stretch").alias("part")
    return rendered.select(
        "conv_id", part, "text", "loss_spans", "in_order", "accepting"
    )


def parse_rendered_conversations(
    rendered: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse rendered conversations into counts and digests for validation against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the
    unescaped text of the loss spans. Parts are hashed incrementally, without buffering the whole conversation.
    """
    schema = build_schema(
        conv_id=rendered.schema["conv_id"].dataType,
        n_turns=BIGINT,
        turns_sha256=TEXT,
        loss_chars=BIGINT,
        loss_sha256=TEXT,
        formatted_chars=BIGINT,
        in_order=BOOLEAN,
        complete=BOOLEAN,
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_partition_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_BATCH)
        )
        conversations = groupby(
            (part for batch in chunks for part in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        digests = (
            {"conv_id": conv_id} | _compute_digests(parts, template)
            for conv_id, parts in conversations
        )
        for rows in batched(digests, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return (
        rendered.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(compute_partition_digests, schema)
    )


def _with_state(turns: DataFrame) -> DataFrame:
    """Add the ``state`` before each turn and the turn's position within its block (``place``).

    Each block starts in the final state of the previous block.
    """
    last_role = F.max(F.struct("turn", "role"))["role"].alias("role")
    next_block = F.lead("block").over(Window.partitionBy("conv_id").orderBy("block"))
    initial_states = (
        turns.groupBy("conv_id", "block")
        .agg(last_role)
        .withColumn("block", next_block)
        .dropna(subset="block")
    )
    is_turn = F.col("text").isNotNull()
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        is_turn, "turn", "role", "text"
    )
    position = F.count("text").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = turns.unionByName(initial_states, allowMissingColumns=True)
    return combined.withColumns(
        {"state": F.lag("role").over(block_window), "place": position}
    ).where(is_turn)


def _transition_segments(role: Role, opening: Column | str) -> Column:
    """Build a struct of the markers and flags for the transition from ``state`` to the role."""
    fields = {
        "in_order": any_of(
            F.col("state").eqNullSafe(previous_state) for previous_state in role.follows
        ),
        "opening": opening,
        "closing": role.closing,
        "loss": role.loss,
        "accepting": role.accepting,
    }
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(part["text"])
        totals["in_order"] &= part["in_order"]
        totals["complete"] = part["accepting"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
