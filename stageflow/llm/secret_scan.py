"""Finding secrets in text, with a random forest to tell them from look-alikes.

One pattern proposes every long run of letters, digits and a few signs that holds a
digit, another every value after a key name such as password or token, whatever its
length and signs. Most are harmless: checksums, identifiers, file names, plain words.
A forest trained on labelled findings decides by the candidate's length, how its
characters change from one kind to the next, how much of it dictionary words cover,
whether it stands in a path or address or after a key name, and which words are next
to it. A long run inside a longer value is proposed as well as the whole value.

Secrets themselves never leave the operator: a finding gives the place, the length
and a digest. Null and empty texts have no findings, nor has an empty table.
Repeated rows repeat their findings.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{12,}={0,2}")
DIGIT = re.compile(r"\d")
#: A key name and what parts it from its value: a sign, a word for "is", or blanks alone.
KEY_NAME = re.compile(r"""(?:pass(?:word|wort|wd|phrase|code)|pwd|kennwort|mot de passe|contraseña|clave|secret|token|credential|bearer
|(?:api|access|private|auth|encryption)[ _-]?key)(?:[ ](?:key|value|code)\b)?[\w-]{0,40}["'`\]]*
(?:(?:\s+(?:is|ist|est|es))?\s*(?P<sign>=>|:=|[:=])\s*|\s+(?:is|ist|est|es)\s+|\s+)""".replace("\n", ""), re.IGNORECASE)
#: A quoted value, or one up to the next blank or the next parameter of an address.
VALUE = re.compile(r""""((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|`([^`\n]+)`|["'`]?((?:(?!&[\w.-]+=)\S)+)""")
#: Signs that end a sentence, list or bracket rather than an unquoted value.
CLOSING = ".,;)]}>\"'`"
WORD = re.compile(r"[a-z]{2,}")
#: Characters on each side of a candidate in which neighbouring words are looked for.
CONTEXT = 40
#: Neighbouring words are counted in so many groups, by hash, before and after apart.
WORD_GROUPS = 48
#: Common English words that look-alikes are made of: names of files, keys and settings.
DICTIONARY = frozenset("""access account address admin api app archive backup base build cache client cloud code config
content core data database default demo dev document download example file final folder game group guide head hash home host
id image index info item json key lib list local log login main map media message model name network new note number old
online order page password path photo post private prod product project public release report request root sample script
secret server service session setting site source staging start state static status store style system table tag team temp
template test text time title token tool type update upload user util value version video view web word work""".split())


def proposed(text: str) -> dict[tuple[int, int], int]:
    """Places (start, stop) of all candidates; the value is 2 after a key name and a sign, 1 after a key name alone, else 0."""
    places = {m.span(): 0 for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])}
    at = 0
    while key := KEY_NAME.search(text, at):
        at = key.end()
        if value := VALUE.match(text, at):
            start, stop = value.span(value.lastindex)
            if value.lastindex == 4:
                stop = start + len(value[4].rstrip(CLOSING) or value[4])
            places[start, stop] = 2 if key["sign"] else 1
            # After blanks alone, or if it is a name itself, the value can be the key name of the next one.
            if key["sign"] and not re.fullmatch(r"[\w-]+[:=]", value[0]):
                at = value.end()
    return places


def numbers_of(before: str, value: str, after: str, named: int = 0) -> list[float]:
    """The features of one candidate with the text around it; `named` as in `proposed`."""
    body = np.frombuffer(value.encode(), dtype=np.uint8)
    kind = np.select([(body >= 48) & (body <= 57), (body >= 97) & (body <= 122), (body >= 65) & (body <= 90)], [0, 1, 2], 3)
    pairs = np.bincount(kind[:-1] * 4 + kind[1:], minlength=16) / max(1, len(kind) - 1)
    share = np.unique(body, return_counts=True)[1] / len(body)
    covered = sum(len(w) for w in WORD.findall(value.lower()) if w in DICTIONARY)
    in_path = value.count("/") + (before[-1:] in "/\\.:") * bool(before) + ("://" in before[-20:]) + (after[:1] == ".")
    near = np.zeros(2 * WORD_GROUPS)
    for side, words in enumerate((WORD.findall(before.lower())[-3:], WORD.findall(after.lower())[:2])):
        for w in words:
            near[side * WORD_GROUPS + zlib.crc32(w.encode()) % WORD_GROUPS] = 1
    return [len(value), named, -float((share * np.log2(share)).sum()), *pairs, covered / len(value), in_path,
            before.rstrip()[-2:].count("=") + before.rstrip(" \"'")[-1:].count(":"), *near]


def candidates(docs: DataFrame) -> DataFrame:
    """`doc_id`, `start` (character, from 0), `length`, `digest` and `numbers` of every candidate in `docs`."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("digest", pa.string()),
                        ("numbers", pa.list_(pa.float64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for (start, stop), named in proposed(text or "").items():
                    value = text[start:stop]
                    numbers = numbers_of(text[max(0, start - CONTEXT):start], value, text[stop:stop + CONTEXT], named)
                    rows.append((doc_id, start, stop - start, hashlib.sha256(value.encode()).hexdigest(), numbers))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, start long, length long, digest string, numbers array<double>")


def train(findings: DataFrame, trees: int = 40, depth: int = 10, seed: int = 5) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings: `text` and `is_secret` (0 or 1), which holds for every candidate in the text."""
    # The label takes the place of the id. Findings are few and training reads them often, so they are stored and spread over all cores.
    numbers = stored(candidates(findings.select(F.col("is_secret").alias("doc_id"), "text"))
                     .repartition(findings.sparkSession.sparkContext.defaultParallelism, "digest", "start"), "finding-numbers")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(
        numbers.select(array_to_vector("numbers").alias("features"), F.col("doc_id").cast("double").alias("label")))


def scan(docs: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """Every candidate in `docs`: `doc_id`, `start`, `length`, `digest`, `score` (0 to 1) and `is_secret`."""
    scored = model.transform(candidates(docs).withColumn("features", array_to_vector("numbers")))
    return (scored.withColumn("score", vector_to_array("probability")[1])
            .select("doc_id", "start", "length", "digest", "score", (F.col("score") >= threshold).alias("is_secret")))
