"""Finding licence notices through a positional index of their rarest words, with built-in functions only.

A first scan counts in how many documents each word of the templates stands. The index then posts each template's
words of highest inverse document frequency (IDF) with their positions. In the second scan, every indexed word of a
text proposes where a notice would start. The template's other postings are intersected with the text at their
relative positions, which gives the score, and last the key phrases are verified.

The rarest word of a template's first key phrase is always posted, so no notice is missed, however many a text has.
Texts are never shuffled, and the index has the size of the templates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.llm.documents import (
    nested_literal,
    bind_once,
    select_texts,
    total,
    with_expensive_column,
)
from tradequay.llm.licence_templates import LICENCE_WORD, TEMPLATES, Template

_POSTINGS_TYPE = "map<string, array<struct<template: bigint, offset: bigint>>>"
_TEMPLATES_TYPE = """array<struct<label: string, postings: array<struct<word: string, offset: int, idf: double>>,
    phrases: array<struct<offsets: array<int>, words: array<string>>>>>"""


@dataclass(frozen=True)
class LicenceScanConfig:
    """Each template posts the rarer half of its words, but no more than ``rare_words``.

    Beside its first key phrase, its words may have moved by ``slack``.
    """

    templates: Sequence[Template] = TEMPLATES
    rare_words: int = 8
    slack: int = 2
    min_score: float = 0.5


def scan_licences(
    docs: DataFrame, settings: LicenceScanConfig = LicenceScanConfig()
) -> DataFrame:
    """Each row's ``doc_id``, ``n_words`` and ``notices``, which are in order of position and empty if there are none.

    A notice has the ``word``, counted from 0, at which its first key phrase starts, its ``template``'s number and
    ``label``, and a ``score``: the share, by IDF, of the template's posted words that stand in their places.
    Words are separated by ASCII characters other than letters and digits, and compared without case.
    """
    scanned = with_expensive_column(
        _split(docs),
        "notices",
        build_licence_index(docs, settings).notices(F.col("words")),
    )
    return scanned.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "notices"
    )


def build_licence_index(
    docs: DataFrame, settings: LicenceScanConfig = LicenceScanConfig()
) -> LicenceIndex:
    """The index of the templates' words that are rarest in this corpus."""
    vocabulary = sorted(
        {word for template in settings.templates for word in template.words}
    )
    # The empty word, which no text has, is added to each and so counts the documents.
    present = F.array_append(
        F.array_intersect("words", nested_literal(vocabulary, "array<string>")), ""
    )
    counts = dict(
        _split(docs)
        .select(F.explode(present).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    idf = {
        word: 1 + math.log((counts.get("", 0) + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }
    return LicenceIndex(settings, idf)


def _split(docs: DataFrame) -> DataFrame:
    # The Kelvin sign is the one character whose lower case would pass for an ASCII letter.
    lowered = F.lower(
        F.replace(
            "text", F.lit("\N{KELVIN SIGN}"), F.lit("\N{GREEK CAPITAL LETTER KAPPA}")
        )
    )
    return with_expensive_column(
        select_texts(docs),
        "words",
        F.regexp_extract_all(lowered, F.lit(LICENCE_WORD), 0),
    )


class LicenceIndex:
    """The postings by word and by template. Offsets count from the start of a template's first key phrase."""

    def __init__(self, settings: LicenceScanConfig, idf: Mapping[str, float]):
        self._settings = settings
        self._drifts = range(-settings.slack, settings.slack + 1)
        self._templates = [
            self._entry(template, idf) for template in settings.templates
        ]
        self._by_word = defaultdict(list)
        for number, template in enumerate(self._templates):
            for posting in template["postings"]:
                self._by_word[posting["word"]].append(
                    {"template": number, "offset": posting["offset"]}
                )

    def posted_words(self) -> set[str]:
        return set(self._by_word)

    def _entry(self, template: Template, idf: Mapping[str, float]) -> dict:
        words, ((origin, first), *others) = template.words, template.key_phrases
        rarest = sorted(range(len(words)), key=lambda at: -idf[words[at]])
        certain = next(at for at in rarest if origin <= at < origin + len(first))
        posted = sorted(
            {certain, *rarest[: min(self._settings.rare_words, len(words) // 2)]}
        )
        movable = [
            {"offsets": [at - origin + by for by in self._drifts], "words": phrase}
            for at, phrase in others
        ]
        return {
            "label": template.label,
            "postings": [
                {"word": words[at], "offset": at - origin, "idf": idf[words[at]]}
                for at in posted
            ],
            "phrases": [{"offsets": [0], "words": first}, *movable],
        }

    def notices(self, words: Column) -> Column:
        templates = nested_literal(self._templates, _TEMPLATES_TYPE)
        count = len(self._templates)

        def verified(proposal: Column) -> Column:
            start = F.floor(proposal / count).cast("int")
            number = (proposal % count).cast("int")

            def notice(template: Column) -> Column:
                def if_sure(score: Column) -> Column:
                    fields = {
                        "word": start.cast("long"),
                        "template": number,
                        "label": template.label,
                        "score": score,
                    }
                    is_sure = (
                        score >= self._settings.min_score
                    ) & self._has_key_phrases(words, start, template)
                    return F.when(
                        is_sure,
                        F.struct(
                            *(value.alias(name) for name, value in fields.items())
                        ),
                    )

                return bind_once(self._score(words, start, template), if_sure)

            return bind_once(templates[number], notice)

        return F.array_compact(F.transform(self._proposals(words), verified))

    def _proposals(self, words: Column) -> Column:
        """The distinct pairs of a start and a template that the indexed words point to, each as one number."""
        postings = nested_literal(self._by_word, _POSTINGS_TYPE)
        count = len(self._templates)
        hits = F.array_compact(
            F.transform(
                words, lambda word, at: F.when(word.isin(list(self._by_word)), at)
            )
        )

        def proposed(at: Column) -> Column:
            return F.transform(
                postings[words[at]],
                lambda posting: (at - posting.offset) * count + posting.template,
            )

        proposals = F.array_distinct(F.flatten(F.transform(hits, proposed)))
        return F.sort_array(F.filter(proposals, lambda proposal: proposal >= 0))

    def _score(self, words: Column, start: Column, template: Column) -> Column:
        def in_place(posting: Column) -> Column:
            place = start + posting.offset
            return F.exists(
                F.lit(list(self._drifts)),
                lambda drift: F.get(words, place + drift) == posting.word,
            )

        return total(F.filter(template.postings, in_place).idf, 0.0) / total(
            template.postings.idf, 0.0
        )

    @staticmethod
    def _has_key_phrases(words: Column, start: Column, template: Column) -> Column:
        def stands_at(phrase: Column, place: Column) -> Column:
            return (
                F.transform(phrase, lambda _, step: F.get(words, place + step))
                == phrase
            )

        return F.forall(
            template.phrases,
            lambda phrase: F.exists(
                phrase.offsets, lambda offset: stands_at(phrase.words, start + offset)
            ),
        )
