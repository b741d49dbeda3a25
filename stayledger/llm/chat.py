"""Render conversations as training text, applying the minimum-cost repair that makes each role sequence valid."""

from dataclasses import dataclass, field
from itertools import pairwise, zip_longest
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.tasks import ship_library, sanitize_text
from stayledger.llm.turn_automaton import END, START, TurnAutomaton
from stayledger.operators.joins import lookup_join
from stayledger.session import checkpointed

_RENDERED_SCHEMA = """
    text string, roles array<string>, repair_cost double,
    edits array<struct<turn: long, action: string, role: string>>,
    assistant_spans array<struct<start: long, stop: long>>
"""


@dataclass(frozen=True)
class ChatFormatter:
    """Renders each turn between ``opening`` and ``closing``, joining merged turns with ``separator``.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Rows are deduplicated on all four columns.
    Null text is treated as empty, null or unknown roles are inferred, and rows with a null ``conv_id`` form a
    single conversation.

    A conversation with more than ``part_turns`` rows is never loaded into a single task. It is split across several
    output rows, whose texts concatenate in ``part`` order to the full text. The repair is still globally optimal.
    """

    automaton: TurnAutomaton = field(default_factory=TurnAutomaton)
    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    part_turns: int = 2048

    def format(self, conversations: DataFrame) -> DataFrame:
        """Return one row per ``conv_id`` and ``part`` with its ``text``, the ``roles`` of the turns it opens, the
        ``repair_cost``, the ``edits`` applied, and the ``assistant_spans`` (code point offsets) to train on.
        """
        ship_library(conversations.sparkSession)
        turn = F.struct(
            F.isnull("turn").alias("unnumbered"),
            F.col("turn").cast("long").alias("number"),
            *(sanitize_text(name).alias(name) for name in ("role", "text")),
        )
        turns = conversations.select(
            F.struct("conv_id").alias("conversation"), turn.alias("turn")
        )
        oversized = checkpointed(
            turns.groupBy("conversation")
            .count()
            .filter(F.col("count") > self.part_turns)
            .drop("count")
        )
        parts = (
            lookup_join(turns, oversized, ["conversation"], "left_anti")
            .groupBy("conversation")
            .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
            .withColumns({"part": F.lit(0), "entry": F.lit(START), "goal": F.lit(END)})
        )
        if not oversized.isEmpty():
            parts = parts.unionByName(
                self._split(lookup_join(turns, oversized, ["conversation"]))
            )
        render_udf = F.udf(self.render, _RENDERED_SCHEMA, useArrow=True)
        rendered = parts.select(
            "conversation.conv_id",
            "part",
            render_udf("turns", "entry", "goal").alias("rendered"),
        )
        return rendered.select("conv_id", "part", "rendered.*")

    def render(
        self, turns: list[Any], start_state: str = START, end_state: str = END
    ) -> dict[str, Any]:
        """Repair and render ordered turns, each with a ``number``, ``role`` and ``text``."""
        steps = self.automaton.repair(
            [turn["role"] for turn in turns], start_state, end_state
        )
        text, roles, edits, spans = "", [], [], []
        for step, turn in zip_longest(
            steps, turns, fillvalue={"number": None, "text": ""}
        ):
            actions = [("insert", role) for role in step.inserted]
            actions += [("relabel", step.role)] * step.relabelled + [
                ("merge", step.role)
            ] * step.merged
            edits += [
                {"turn": turn["number"], "action": action, "role": role}
                for action, role in actions
            ]
            text += self.separator * step.merged
            for role in () if step.merged else (*step.inserted, step.role):
                if roles or start_state != START:
                    text += self.closing
                if role != END:
                    text += self.opening.format(role=role)
                    roles.append(role)
            if step.role == "assistant" and turn["text"]:
                spans.append(
                    {"start": len(text), "stop": len(text) + len(turn["text"])}
                )
            text += turn["text"]
        cost = float(sum(step.cost for step in steps))
        return {
            "text": text,
            "roles": roles,
            "repair_cost": cost,
            "edits": edits,
            "assistant_spans": spans,
        }

    def _split(self, turns: DataFrame) -> DataFrame:
        """Split oversized conversations into parts and find the start and end state of each part.

        Each part is first reduced to a state-to-state cost matrix. Only these small matrices are aggregated per
        conversation, and the same minimum-cost search runs over them.
        """

        @F.udf("map<string, map<string, double>>", useArrow=True)
        def compute_cost_matrix(roles: list[str]) -> dict:
            return self.automaton.crossing_costs(roles)

        @F.udf(
            "array<struct<piece: long, part: int, entry: string, goal: string>>",
            useArrow=True,
        )
        def find_boundary_states(chunks: list[Any]) -> list[tuple]:
            chunks = sorted(chunks, key=lambda chunk: chunk["piece"])
            state_pairs = pairwise(
                self.automaton.states_between([chunk["costs"] for chunk in chunks])
            )
            return [
                (chunks[part]["piece"], part, start, end)
                for part, (start, end) in enumerate(state_pairs)
            ]

        chunk_id = F.expr(f"monotonically_increasing_id() div {self.part_turns}")
        sorted_turns = checkpointed(
            turns.distinct()
            .orderBy("conversation", "turn")
            .withColumn("piece", chunk_id)
        )
        chunks = sorted_turns.groupBy("conversation", "piece").agg(
            F.sort_array(F.collect_list("turn")).alias("turns")
        )
        boundary_states = (
            chunks.withColumn("costs", compute_cost_matrix("turns.role"))
            .groupBy("conversation")
            .agg(F.collect_list(F.struct("piece", "costs")).alias("pieces"))
            .select("conversation", F.inline(find_boundary_states("pieces")))
        )
        return chunks.join(boundary_states, ["conversation", "piece"]).drop("piece")
