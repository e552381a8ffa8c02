"""Quality rules as a short-circuit cascade, in built-in functions only.

A document is rejected by the first rule it fails, and later rules are not computed for it. So the order never changes
the verdict, only the cost, and the best order asks first the rule that rejects most per second. Both figures depend
on the corpus and are measured on a sample of it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.llm.documents import bounded_sample, select_id_and_text
from starlot.llm.expressions import text_or_empty, with_computed_columns
from starlot.llm.text_measures import MEASURES
from starlot.storage.scratch import materialize, scratch_scope

CALIBRATION_DOCUMENTS = 1000

# Differences between two jobs' times below this are noise.
_MIN_SECONDS = 0.001


@dataclass(frozen=True)
class Rule:
    """A reason to reject. The parameters of ``rejects`` name what it needs: ``text``, or any of ``MEASURES``."""

    name: str
    rejects: Callable[..., Column]

    @property
    def needs(self) -> list[str]:
        return list(inspect.signature(self.rejects).parameters)

    @property
    def work(self) -> set[str]:
        """What takes time: the measures, which rules share, and under the rule's name what it does to the text."""
        return {self.name if name == "text" else name for name in self.needs}

    def verdict(self) -> Column:
        """Whether the rule rejects a row that has a column for each of its needs."""
        return F.coalesce(self.rejects(*map(F.col, self.needs)), F.lit(False))


@dataclass(frozen=True)
class RuleEstimate:
    """The time on the sample that a rule adds to those before it, and the share it rejects of what they pass."""

    rule: Rule
    seconds: float
    rejected_share: float


TOO_SHORT = Rule("too_short", lambda n_words: n_words < 20)
REPETITIVE = Rule(
    "repetitive", lambda n_repeat_words, n_words: 100 * n_repeat_words > 30 * n_words
)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda n_symbols, n_words: 10 * n_symbols > n_words),
    Rule("repeated_lines", lambda n_dup_lines, n_lines: 2 * n_dup_lines > n_lines),
    Rule("shouting", lambda n_capitals, word_chars: 5 * n_capitals > 2 * word_chars),
    Rule(
        "few_letters", lambda n_non_letters, word_chars: 2 * n_non_letters > word_chars
    ),
    Rule("stuttering", lambda n_echoes, n_words: 100 * n_echoes > 30 * n_words),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = CALIBRATION_DOCUMENTS,
) -> DataFrame:
    """For every row: ``doc_id``, the measures named in ``report``, ``kept``, and the rule it was ``rejected_by``.

    Reported measures are computed for all rows, and cost the rules nothing more. A document that fails several rules
    is put down to the first in the cascade, which can differ between runs; ``kept`` cannot.

    A null text is the empty text, which has no words and is too short. Long texts are measured in full. A value
    exactly at a limit passes. Each row is judged alone, whatever its id and however often it is repeated. No rows give
    no rows. Other columns are ignored.
    """
    cascade = calibrate_rules(docs, rules, report=report, sample_size=sample_size)
    judged = _apply_rules(cascade, _with_measures(select_id_and_text(docs), report))
    return judged.select(
        "doc_id", *report, F.isnull("rejected_by").alias("kept"), "rejected_by"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    sample_size: int = CALIBRATION_DOCUMENTS,
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns. Nothing is shuffled."""
    wrapped = docs.select(
        F.struct("*").alias("document"), text_or_empty().alias("text")
    )
    judged = _apply_rules(
        calibrate_rules(docs, rules, sample_size=sample_size), wrapped
    )
    return judged.filter(F.isnull("rejected_by")).select("document.*")


def calibrate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = CALIBRATION_DOCUMENTS,
) -> list[RuleEstimate]:
    """The rules in the order of the cascade, from their verdicts and times on at most ``sample_size`` documents."""
    needed = [name for name in MEASURES if any(name in rule.needs for rule in rules)]
    work = {
        name: MEASURES[name](F.col("text")) for name in needed if name not in report
    }
    work |= {rule.name: rule.verdict() for rule in rules if "text" in rule.needs}

    with scratch_scope(docs.sparkSession):
        # Measuring the sample also warms up the code that is timed next.
        sample = materialize(
            _with_measures(
                bounded_sample(select_id_and_text(docs), sample_size), needed
            )
        )
        outcomes = (
            sample.groupBy(F.array(*(rule.verdict() for rule in rules)))
            .count()
            .collect()
        )

        def seconds(value: Column) -> float:
            timed = with_computed_columns(sample, value=value).select(
                "value", F.octet_length("text")
            )
            began = perf_counter()
            timed.write.format("noop").mode("overwrite").save()
            return perf_counter() - began

        overhead = min(seconds(F.lit(0)) for _ in range(2))
        costs = {
            name: max(seconds(value) - overhead, 0) for name, value in work.items()
        }
    return order_by_rejections_per_cost(rules, costs, outcomes)


def order_by_rejections_per_cost(
    rules: Sequence[Rule],
    costs: Mapping[str, float],
    outcomes: Sequence[tuple[Sequence[bool], int]],
) -> list[RuleEstimate]:
    """Take again and again the rule that rejects most per cost of the documents still left; of equals, the cheaper.

    ``costs`` has the seconds for each piece of ``Rule.work``, which is paid by the first rule that needs it.
    ``outcomes`` counts the documents by their verdicts under all rules, so rules that overlap are not credited twice.
    """
    order, waiting = [], dict(enumerate(rules))
    while waiting:
        left = sum(count for _, count in outcomes) or 1
        estimates = {
            number: RuleEstimate(
                rule,
                max(sum(costs.get(name, 0) for name in rule.work), _MIN_SECONDS),
                sum(count for verdicts, count in outcomes if verdicts[number]) / left,
            )
            for number, rule in waiting.items()
        }
        best = max(
            estimates,
            key=lambda n: (
                estimates[n].rejected_share / estimates[n].seconds,
                -estimates[n].seconds,
            ),
        )
        order.append(estimates[best])
        costs = {**costs, **dict.fromkeys(waiting.pop(best).work, 0)}
        outcomes = [
            (verdicts, count) for verdicts, count in outcomes if not verdicts[best]
        ]
    return order


def _with_measures(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    docs = docs.withColumn("text", text_or_empty())
    return with_computed_columns(
        docs, **{name: MEASURES[name](F.col("text")) for name in names}
    )


def _apply_rules(cascade: Sequence[RuleEstimate], rows: DataFrame) -> DataFrame:
    """Add ``rejected_by``. A measure is computed once, when a rule first needs it, and only for the rows still in."""
    rows, still_in = rows.withColumn(
        "rejected_by", F.lit(None).cast("string")
    ), F.isnull("rejected_by")
    for rule in (estimate.rule for estimate in cascade):
        missing = [name for name in rule.needs if name not in rows.columns]
        rows = with_computed_columns(
            rows,
            **{
                name: F.when(still_in, MEASURES[name](F.col("text")))
                for name in missing
            },
        )
        rows = rows.withColumn(
            "rejected_by", F.coalesce("rejected_by", F.when(rule.verdict(), rule.name))
        )
    return rows
