"""Telling random strings from ordinary identifiers by two character Markov chains, in built-in functions only."""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.llm.documents import bounded_sample, select_id_and_text
from starlot.llm.expressions import excerpt, let, text_or_empty

# The characters of keys in hexadecimal, base 32 and both forms of base 64. State 0 is the start or any other.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_STATES = len(ALPHABET) + 1

_SHORT_WORD = r"(?<![A-Za-z0-9])[A-Za-z0-9]{2,15}(?![A-Za-z0-9])"

# Each state starts out with so many observations, spread evenly.
_PRIOR_COUNT = 8.0


@dataclass(frozen=True)
class RandomnessModel:
    """For each pair of states, the log of how much likelier that step is in a random string than in an ordinary one."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Count the steps in all rows of ``token`` and ``is_random``. Rows with a null are skipped."""
        steps = samples.filter("is_random IS NOT NULL").select(
            "is_random", F.explode(_transitions(F.col("token")))
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, step, count in steps.groupBy(steps.columns).count().collect():
            counts[is_random][step] = count
        random = _log_probabilities(counts[True])
        ordinary = _log_probabilities(counts[False])
        return cls(tuple(round(one - other, 4) for one, other in zip(random, ordinary)))

    def score(self, token: Column) -> Column:
        """The log-likelihood ratio of a token per character; above 0 it looks random."""
        table = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        total = F.aggregate(
            _transitions(token), F.lit(0.0), lambda so_far, step: so_far + table[step]
        )
        return F.try_divide(total, F.length(token))


def labelled_samples(
    docs: DataFrame, sample_size: int = 500, excerpt_chars: int = 2000
) -> DataFrame:
    """Samples for those who have no labelled secrets, from ``excerpt_chars`` of at most ``sample_size`` documents.

    Ordinary are the corpus's own short words and numbers, alone and joined the ways programmers join them. Random are
    digests of the same words, spelled in the alphabets of real keys.
    """
    tokens = F.regexp_extract_all(
        excerpt(text_or_empty(), excerpt_chars), F.lit(_SHORT_WORD), 0
    )

    def triples(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(3))
        return F.transform(starts, lambda start: F.slice(words, start, 3))

    sample = bounded_sample(select_id_and_text(docs), sample_size)
    phrases = sample.select(F.explode(let(tokens, triples)).alias("words")).filter(
        F.size("words") > 0
    )
    spaced = F.concat_ws(" ", "words")
    digest = F.sha1(F.concat_ws(" ", "words"))
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    letters_and_digits = F.translate(base64, "+/", "")
    identifiers = [
        F.concat_ws("", "words"),
        F.lower(F.concat_ws("_", "words")),
        F.upper(F.concat_ws("_", "words")),
        F.concat_ws("-", "words", F.pmod(F.hash("words"), F.lit(2100))),
        F.concat_ws("/", "words"),
        F.replace(F.initcap(spaced), F.lit(" ")),
    ]
    keys = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(letters_and_digits),
    ]

    def one_of(spellings: list[Column]) -> Column:
        turn = F.pmod(F.xxhash64("words"), F.lit(len(spellings)))
        return F.coalesce(
            *(
                F.when(turn == number, spelling)
                for number, spelling in enumerate(spellings)
            )
        )

    kinds = [
        (F.col("words")[0], False),
        (one_of(identifiers), False),
        (one_of(keys), True),
    ]
    rows = (
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for token, is_random in kinds
    )
    return phrases.select(F.inline(F.array(*rows)))


def _transitions(token: Column) -> Column:
    """The token's transitions, each as the number ``previous state * _STATES + state``."""
    states = F.transform(
        F.split(token, ""), lambda character: F.instr(F.lit(ALPHABET), character)
    )
    return let(
        states,
        lambda path: F.transform(
            path,
            lambda state, at: F.coalesce(F.get(path, at - 1), F.lit(0)) * _STATES
            + state,
        ),
    )


def _log_probabilities(counts: Counter) -> list[float]:
    totals = Counter()
    for step, count in counts.items():
        totals[step // _STATES] += count
    return [
        log(
            (counts[step] + _PRIOR_COUNT / _STATES)
            / (totals[step // _STATES] + _PRIOR_COUNT)
        )
        for step in range(_STATES * _STATES)
    ]
