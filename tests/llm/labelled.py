"""A synthetic corpus with quality and toxicity labels. The toxic terms are also synthetic."""

from __future__ import annotations

import random
import zlib

from tests.llm.corpus import random_prose

SYNTHETIC_TOXIC_TERMS = (
    "grobnak",
    "snerfle",
    "wuzzock",
    "blarghed",
    "blarghing",
    "drexish",
)

_DEFECTS = (
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:12] for _ in range(9)),
)


def labelled_texts(
    count: int, abuse=SYNTHETIC_TOXIC_TERMS
) -> tuple[list[str], list[tuple]]:
    """Generate texts and (doc_id, quality, toxic) labels: about 20% low quality, 12.5% toxic."""
    rng, texts, labels = random.Random(count), [], []
    for doc_id in range(count):
        words = random_prose(doc_id, rng.randrange(30, 200)).split(" ")
        is_high_quality = rng.random() > 0.2
        is_toxic = rng.random() < 0.125
        for _ in range(is_toxic * (2 + len(words) // 50)):
            words.insert(rng.randrange(10), rng.choice(abuse))
        texts.append(
            " ".join(words) if is_high_quality else rng.choice(_DEFECTS)(words)
        )
        labels.append((doc_id, int(is_high_quality), int(is_toxic)))
    return texts, labels


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0
