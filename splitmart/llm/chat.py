"""Format conversations as training text using a declarative template and a role state machine."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.llm.corpus import text_or_empty
from splitmart.scaling.ordering import add_running_aggregates


@dataclass(frozen=True)
class Role:
    """A state in the role state machine, with its turn markers and allowed transitions."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    learn_text: bool = False
    learn_closing: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers and valid role transitions of a chat format.

    An unknown role is written by name between the first two ``other`` markers. Markers that occur
    in text are escaped with a backslash after their first character, and backslashes are doubled.
    """

    begin: str
    first_roles: tuple[str, ...]
    roles: Mapping[str, Role]
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        for left, right in product(self.markers, repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if (
                len(left) < 2
                or "\\" in left
                or overlaps
                or (left != right and left in right)
            ):
                raise ValueError(
                    f"the marker {left!r} cannot be told from text or {right!r}"
                )

    @cached_property
    def markers(self) -> list[str]:
        role_markers = (
            m for role in self.roles.values() for m in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.other, *role_markers})

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in a string of complete formatted turns."""
        role_by_opening = {role.opening: name for name, role in self.roles.items()}
        parts = re.split(f"({'|'.join(map(re.escape, self.markers))})", formatted)
        for preceding_text, marker, text in zip(parts[::2], parts[1::2], parts[2::2]):
            if marker in role_by_opening:
                yield role_by_opening[marker], self.unescape(text)
            elif marker == self.other[1]:
                yield self.unescape(preceding_text), self.unescape(text)


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    first_roles=("system", "user"),
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", ("user",)),
        "user": Role("[INST]", "[/INST]", ("assistant",)),
        "assistant": Role(
            "[REPLY]", "</s>", ("user", "tool"), learn_text=True, may_end=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", ("assistant", "tool")),
    },
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Apply the chat template to each turn and validate its role transition.

    Returns ``conv_id``, ``position``, ``role``, ``legal``, ``may_end`` and ``segments`` per row.
    Each segment has a ``text`` and a ``loss`` mask flag; concatenated in order, they form the
    formatted conversation. A turn is ``legal`` if its role may follow the previous state. Illegal
    turns are still formatted, and the state machine continues from their role. Long conversations
    are split across tasks.

    Turns are ordered by ``turn`` with nulls last, breaking ties by role and text. Duplicate rows
    are separate turns. A null text or role is treated as empty, and texts are never truncated. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    normalized_df = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        ).alias("step"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.lit(1).cast("long").alias("one"),
    )
    running_aggs = {"n_earlier": (F.sum, "one"), "previous": (F.max, "step")}
    ordered_df = add_running_aggregates(
        normalized_df, ["conv_id"], ["step", "text"], running_aggs
    )

    role = F.col("step.role")
    prev_role = F.col("previous.role")
    is_first = F.col("previous").isNull()
    is_legal = F.when(is_first, role.isin(*template.first_roles))
    for name, spec in template.roles.items():
        is_legal = is_legal.when(prev_role == name, role.isin(*spec.followed_by))
    terminal_roles = [name for name, spec in template.roles.items() if spec.may_end]
    return ordered_df.select(
        "conv_id",
        F.coalesce("n_earlier", F.lit(0)).alias("position"),
        role.alias("role"),
        is_legal.otherwise(False).alias("legal"),
        role.isin(terminal_roles).alias("may_end"),
        _build_segments(
            template, role, F.when(is_first, template.begin).otherwise("")
        ).alias("segments"),
    )


def validate_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute ``n_turns``, ``first_illegal`` and ``valid`` per conversation of ``format_turns``."""
    return formatted_df.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.min(F.when(~F.col("legal"), F.col("position"))).alias("first_illegal"),
        (F.bool_and("legal") & F.max_by("may_end", "position")).alias("valid"),
    )


def _build_segments(template: ChatTemplate, role: Column, prefix: Column) -> Column:
    def get_role_field(field: str, default: Column) -> Column:
        specs = template.roles.items()
        cases = (F.when(role == name, getattr(spec, field)) for name, spec in specs)
        return F.coalesce(*cases, default)

    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    name_prefix, name_suffix, default_closing = map(F.lit, template.other)
    default_opening = F.concat(name_prefix, template.escape(role), name_suffix)
    no_loss = F.lit(False)
    return F.array(
        make_segment(
            F.concat(prefix, get_role_field("opening", default_opening)), no_loss
        ),
        make_segment(
            template.escape(F.col("text")), get_role_field("learn_text", no_loss)
        ),
        make_segment(
            get_role_field("closing", default_closing),
            get_role_field("learn_closing", no_loss),
        ),
    )
