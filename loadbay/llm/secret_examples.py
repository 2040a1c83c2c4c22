"""Synthetic labelled findings for bootstrapping a model when no reviewed findings exist yet.

All data comes from a seeded generator. Positive examples are random strings in real credential
formats. Negative examples are typical false positives of the detection rules: placeholders,
variable references, checksums, identifiers, long words, and weak passwords in tests and docs.
"""

import random
import re
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from loadbay.llm.encoders import SPACE_MARKER
from loadbay.llm.secret_candidates import WORD_LENGTHS
from loadbay.llm.secret_scan import (
    REDACTED,
    SecretModel,
    find_candidates,
    train_secret_model,
)

HEX = "0123456789abcdef"
UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/"

# Published API key formats, as (prefix, alphabet, length after the prefix).
KEY_SPECS = (
    ("AKIA", UPPER_ALPHANUMERIC, 16),
    ("ASIA", UPPER_ALPHANUMERIC, 16),
    ("AIza", ALPHANUMERIC + "_-", 35),
    ("ghp_", ALPHANUMERIC, 36),
    ("glpat-", ALPHANUMERIC, 20),
    ("xoxb-", ALPHANUMERIC + "-", 48),
    ("sk_live_", ALPHANUMERIC, 24),
    ("sk-", ALPHANUMERIC, 48),
)
SECRET_LENGTHS = (10, 14, 16, 20, 24, 32, 40, 64)
SECRET_NAMES = "password passwd DB_PASSWORD pwd secret client_secret token authToken api_key".split()
ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}"',
)
DIGEST_LABELS = (
    "commit ",
    "sha256:",
    "checksum=",
    "md5 ",
    "revision ",
    "etag: ",
    "request id ",
)
PLACEHOLDERS = (
    "changeme",
    "your_key_here",
    "********",
    "xxxxxxxxxxxx",
    "12345678",
    REDACTED,
)
PRODUCTION_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/settings.py",
    "src/main.js",
    "web",
    None,
)
SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/guide.md",
    "examples/demo.sh",
    "fixtures/users.json",
)


def load_dictionary_words(path: str) -> list[str]:
    """Return the whole words in a SentencePiece model's vocabulary, lowercased and sorted."""
    processor = SentencePieceProcessor(model_file=path)
    word_pattern = re.compile(
        f"{SPACE_MARKER}[a-z]{{{WORD_LENGTHS[0]},{WORD_LENGTHS[-1]}}}"
    )
    pieces = map(str.lower, processor.id_to_piece(list(range(len(processor)))))
    return sorted({piece[1:] for piece in pieces if word_pattern.fullmatch(piece)})


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], num_lines: int = 4000, seed: int = 0
) -> DataFrame:
    """Return labelled candidates from ``num_lines`` synthetic lines, half of them with a secret."""
    generator = _SyntheticLineGenerator(dictionary, seed)
    lines = [generator.line(is_secret=i % 2 == 0) for i in range(num_lines)]
    return find_candidates(spark.createDataFrame(pa.Table.from_pylist(lines)))


def train_baseline_model(spark: SparkSession, vocabulary_path: str) -> SecretModel:
    """Train a model on synthetic findings, using a SentencePiece vocabulary as the dictionary."""
    dictionary = load_dictionary_words(vocabulary_path)
    return train_secret_model(
        generate_synthetic_findings(spark, dictionary), dictionary
    )


class _SyntheticLineGenerator:
    def __init__(self, dictionary: Sequence[str], seed: int):
        self._dictionary = dictionary
        self._random = random.Random(seed)
        self._pick, self._between = self._random.choice, self._random.randint

    def line(self, is_secret: bool) -> dict:
        if self._random.random() < 0.12:
            snippet = self._chosen_password()
            paths = PRODUCTION_PATHS if is_secret else SAMPLE_PATHS
        else:
            snippet = self._secret() if is_secret else self._false_alarm()
            paths = PRODUCTION_PATHS + SAMPLE_PATHS
        text = " ".join([*self._words(0, 4), snippet, *self._words(0, 4)])
        return {"text": text, "path": self._pick(paths), "is_secret": is_secret}

    def _secret(self) -> str:
        prefix, alphabet, length = self._pick(KEY_SPECS)
        alphabets = (
            HEX,
            HEX,
            HEX.upper(),
            ALPHANUMERIC,
            BASE64,
            ALPHANUMERIC + "!#$%*",
        )
        secret = self._string(self._pick(alphabets), self._pick(SECRET_LENGTHS))
        jwt = ".".join(
            f"eyJ{self._string(ALPHANUMERIC, size)}" for size in (20, 60, 40)
        )
        pem_body = "\n".join(
            self._string(BASE64, 64) for _ in range(self._between(1, 6))
        )
        snippet_weights = {
            self._assigned(secret): 10,
            prefix + self._string(alphabet, length): 7,
            self._in_url(secret.replace("/", "")): 1,
            f"Authorization: Bearer {self._pick((secret, jwt))}": 1,
            f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----": 1,
        }
        return self._random.choices(
            list(snippet_weights), list(snippet_weights.values())
        )[0]

    def _false_alarm(self) -> str:
        prefix, _, length = self._pick(KEY_SPECS)
        filler = self._pick(
            ("X", "0", "EXAMPLE", "1234567890", "".join(self._words(4, 4)).upper())
        )
        name = "_".join(self._words(1, 3))
        reference = self._pick(
            (f"${{{name.upper()}}}", f"<{name}>", f"{name}()", f"self.{name}")
        )
        digest = self._string(HEX, self._pick((32, 40, 64)))
        identifier = str(uuid.UUID(int=self._random.getrandbits(128), version=4))
        long_name = self._pick("-_/").join(
            [*self._words(3, 7), str(self._between(1, 2030))]
        )
        snippet_weights = {
            self._assigned(self._pick(PLACEHOLDERS)): 2,
            self._assigned(reference): 3,
            self._assigned(" ".join(self._words(1, 4))): 2,
            self._assigned(self._foreign_word(6, 14)): 1,
            self._in_url(self._pick(("password", reference))): 1,
            prefix + (filler * length)[:length]: 3,
            self._pick(DIGEST_LABELS) + self._pick((digest, digest, identifier)): 4,
            self._pick((long_name, long_name.title().replace("_", ""))): 2,
            self._foreign_word(24, 40): 1,
            f"data:image/png;base64,{self._string(BASE64, self._between(40, 200))}": 1,
        }
        return self._random.choices(
            list(snippet_weights), list(snippet_weights.values())
        )[0]

    def _chosen_password(self) -> str:
        word = self._pick((str.lower, str.title))(self._pick(self._dictionary))
        return self._assigned(
            f"{word}{self._between(10, 2030)}{self._pick(('', '!', '#'))}"
        )

    def _assigned(self, value: str) -> str:
        return self._pick(ASSIGNMENT_TEMPLATES).format(self._pick(SECRET_NAMES), value)

    def _in_url(self, password: str) -> str:
        user, host = self._words(2, 2)
        return f"{self._pick(('https', 'postgres'))}://{user}:{password}@{host}.example.com"

    def _foreign_word(self, min_len: int, max_len: int) -> str:
        return "".join(word[:3] for word in self._words(14, 14))[
            : self._between(min_len, max_len)
        ]

    def _words(self, min_words: int, max_words: int) -> list[str]:
        return self._random.choices(
            self._dictionary, k=self._between(min_words, max_words)
        )

    def _string(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))
