"""Edge-case corpus tables. All content, including the insults, is synthetic test data."""

import math
import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "a",
    "A",
    "12 34 !!",
    "one two three four",
    "One  Two\tthree four",
    "onetwo threefour",
    "É é İ ß ǅ",
    "青竹，\U0001f600 é ́",
    "a\xa0b\x85c\x1cd e\x00f",
    "it's they'll 'RE ''s   \n\n x <|endoftext|>  ",
    "x" * 3000,
    "go " * 2000,
]


def generate_text(
    seed, num_words: int, syllables: str = "ta ri mo ku sen lo vi da"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def replace_words(text: str, *positions: int, prefix: str = "changed") -> str:
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(0)
    base = generate_text(0, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        base,
        base,
        base.upper(),
        replace_words(base, 70),
        generate_text(1, 30_000),
        "You idiot.",
    ]
    texts += [generate_text(seed, 5 * seed) for seed in range(2, 30)]
    ids = [-3, *range(len(texts) - 2), 2**62]
    vectors = [
        [rng.choice([-1, -0.01, 0, 0.3, 0.5]) for _ in range(3)] for _ in range(90)
    ]
    vectors[20], vectors[21], vectors[40], vectors[41] = (
        None,
        [1, None, 0],
        [math.nan, 0, 0],
        [0, -math.inf, 0],
    )
    return {
        "documents": pa.table(
            {
                "doc_id": ids,
                "text": texts,
                "lang": rng.choices(["en", "de", None], k=len(ids)),
                "source": rng.choices(["b", "b", "B", "é", "", None], k=len(ids)),
                "n_chars": [text and len(text) or None for text in texts],
            }
        ),
        "labels": pa.table(
            {"doc_id": ids[:30], "toxic": rng.choices([0, 0, 1, None], k=30)}
        ),
        "pages": pa.table(
            {
                "page_id": ids,
                "url": rng.choices(
                    [None, "", "http://a.invalid/ü \r\nb: c"], k=len(ids)
                ),
                "html": texts,
            }
        ),
        "embeddings": pa.table(
            {
                "vec_id": range(-20, 70),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
            }
        ),
    }
