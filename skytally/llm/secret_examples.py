"""Synthetic labeled findings for bootstrapping the secret classifier until manually reviewed findings are available.

The examples mimic credential formats and common false positives. All values are randomly generated; none is real.
"""

import string
import uuid
from itertools import cycle, islice
from random import Random

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import secret_words as words
from skytally.sources.tables import literal_table

FINDING_COLUMNS = dict.fromkeys(("candidate", "before", "after", "path"), "string") | {
    "is_secret": "boolean"
}

_ALPHANUMERIC = string.ascii_letters + string.digits
_KEY_LENGTHS = (16, 20, 24, 32, 36, 40, 48, 64)
_ASSIGNMENTS = (" = ", "=", ": ", ' = "', '="', '": "', " = '")


def generate_example_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` findings with the `FINDING_COLUMNS` schema. The output is deterministic for a given seed."""
    generator = _ExampleGenerator(seed)
    # Each template holds generators for the candidate, preceding text and path, followed by the `is_secret` label.
    templates = (
        (generator.random_value, generator.credential_name, generator.any_path, True),
        (generator.hexadecimal, generator.credential_name, generator.any_path, True),
        (generator.service_key, generator.any_text, generator.any_path, True),
        (generator.password, generator.credential_name, generator.live_path, True),
        (generator.base64, generator.plain_name, generator.config_path, True),
        (generator.private_key, generator.any_text, generator.any_path, True),
        (generator.random_value, generator.checksum_name, generator.any_path, False),
        (generator.hexadecimal, generator.prose, generator.any_path, False),
        (generator.random_value, generator.plain_text, generator.generated_path, False),
        (generator.password, generator.credential_name, generator.sample_path, False),
        (generator.password, generator.plain_text, generator.any_path, False),
        (generator.identifier, generator.credential_name, generator.any_path, False),
        (generator.identifier, generator.any_text, generator.any_path, False),
        (generator.ordinary_value, generator.plain_text, generator.any_path, False),
    )
    rows = []
    for make_candidate, make_prefix, make_path, is_secret in islice(
        cycle(templates), count
    ):
        prefix, path = make_prefix(), make_path()
        closing_quote = prefix[-1] if prefix[-1] in "'\"" else ""
        comment = (
            path
            if path in words.SAMPLE_WORDS and generator.random() < 0.5
            else generator.foreign_word()
        )
        rows.append(
            (make_candidate(), prefix, f"{closing_quote} # {comment}", path, is_secret)
        )
    return literal_table(spark, rows, FINDING_COLUMNS)


class _ExampleGenerator(Random):
    """Random generator for candidate values, preceding text and file paths."""

    def one_of(self, *generators) -> str:
        return self.choice(generators)()

    def noise(self, alphabet: str, length: int | None = None) -> str:
        return "".join(self.choices(alphabet, k=length or self.choice(_KEY_LENGTHS)))

    def foreign_word(self) -> str:
        return self.noise("aeioueanrstlhdmg", self.randint(8, 23))

    def hexadecimal(self) -> str:
        return self.noise(self.choice(["0123456789abcdef", "0123456789ABCDEF"]))

    def base64(self) -> str:
        return self.noise(_ALPHANUMERIC + self.choice(["", "+/"]))

    def guid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))

    def random_value(self) -> str:
        return self.one_of(self.hexadecimal, self.base64, self.guid)

    def service_key(self) -> str:
        return self.choice(words.KEY_PREFIXES) + self.noise(
            self.choice([_ALPHANUMERIC, _ALPHANUMERIC.upper()])
        )

    def private_key(self) -> str:
        body = self.noise(f"{_ALPHANUMERIC}+/", self.randint(64, 400))
        return f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"

    def password(self) -> str:
        word_based_password = f"{self.foreign_word()[:7].title()}{self.randrange(9999)}{self.choice('!#$')}"
        return self.choice(
            [word_based_password, self.noise(_ALPHANUMERIC, self.randint(8, 15))]
        )

    def identifier(self) -> str:
        word1, word2, word3 = self.sample(words.DICTIONARY, 3)
        credential = self.choice(words.CREDENTIAL_WORDS)
        number = self.randrange(100)
        masked_value = self.noise(self.choice("xX*0"))
        placeholders = (
            f"your_{word1}_{credential}_here",
            f"${{{word1}_{credential}}}".upper(),
            masked_value,
        )
        names = (
            f"{word1}{word2.title()}{word3.title()}{number}",
            f"{word1}.{word2}.{word3}",
            f"/{word1}/{word2}/{word3}/{number}",
        )
        return self.choice([*placeholders, *names])

    def ordinary_value(self) -> str:
        word = self.foreign_word()
        date = f"{self.randint(1990, 2030)}-{self.randint(1, 12):02}-{self.randint(1, 28):02}"
        url = f"//{word}.example.org/{self.choice(words.DICTIONARY)}/{self.randrange(9999)}"
        ids = self.guid(), self.noise(string.digits)
        return self.choice([word, f"{word.title()}.", word.upper(), date, url, *ids])

    def credential_name(self) -> str:
        name = self.choice(words.CREDENTIAL_WORDS)
        separator = self.choice(_ASSIGNMENTS)
        env_assignment = f"{self.choice(words.DICTIONARY)}_{name}{separator}".upper()
        return self.choice(
            [
                f"{self.foreign_word()} {name}{separator}",
                env_assignment,
                f"the {name} is ",
            ]
        )

    def checksum_name(self) -> str:
        return f"{self.prose()}{self.choice(words.CHECKSUM_WORDS)}{self.choice([' ', self.choice(_ASSIGNMENTS)])}"

    def plain_name(self) -> str:
        return self.foreign_word() + self.choice(_ASSIGNMENTS)

    def prose(self) -> str:
        return f"{self.choice(words.DICTIONARY)} {self.foreign_word()} "

    def plain_text(self) -> str:
        return self.one_of(self.plain_name, self.prose)

    def any_text(self) -> str:
        return self.one_of(self.plain_name, self.prose, self.credential_name)

    def sample_path(self) -> str:
        return self.choice(words.SAMPLE_WORDS)

    def config_path(self) -> str:
        return self.choice(words.CONFIG_PATHS)

    def generated_path(self) -> str:
        return self.choice(words.GENERATED_PATHS)

    def live_path(self) -> str:
        return self.choice(["", f"src/{self.foreign_word()}.py", self.config_path()])

    def any_path(self) -> str:
        return self.one_of(
            self.live_path, self.live_path, self.sample_path, self.generated_path
        )
