"""Synthetic secret-scanning findings for teams that have no labelled findings of their own yet.

Values come from a seeded random generator and mimic either credentials or common scanner false positives. None is a
real credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from moundwatch.operators.lookups import literal_table

FINDING_SCHEMA = (
    "before string, value string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
# Well-known credential formats as (prefix, alphabet, length of the random part).
_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("eyJ", _ALPHANUMERIC + "-_.", 140),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + string.digits * 4 + "---", 50),
)
_PASSWORD_NAMES = "password passwd pwd db_password secret client_secret".split()
_CREDENTIAL_NAMES = [*_PASSWORD_NAMES, "token", "auth_token", "api_key", "apiKey"]
_MISLEADING_NAMES = "key sort_key keywords max_tokens token_type tokenizer auth_mode passengers password_length".split()
_IDENTIFIER_NAMES = "sha1 sha256 md5 checksum digest commit revision etag integrity id request_id order".split()
_PLAIN_NAMES = "name title class file host module output region source".split()
_PLACEHOLDERS = (
    "<your-token-here> ${DB_PASSWORD} {{client_secret}} YOUR_API_KEY_HERE xxxxxxxxxxxxxxxxxxxx ************ changeme "
    "os.environ[ process.env.AUTH_TOKEN read_secret() settings.SECRET_KEY 0000000000000000 placeholder required "
    "$PASSWORD %s {} **** ... true False null None str [REDACTED] input( getpass.getpass() self.password"
).split()
_WORDS = (
    "about account after application because between build client connection default garden handler information "
    "manager morning number people request river service should station through understanding update window"
).split()
_CONFIG_PATHS = (
    ".env",
    "config/production.yaml",
    "deploy/secrets.json",
    "app/settings.py",
)
_EXAMPLE_PATHS = (
    "docs/setup.md",
    "tests/fixtures/login.json",
    "README.md",
    "yarn.lock",
)
_OTHER_PATHS = ("", "web", "forum", "src/main.py", "notes/monday.txt", "scripts/run.sh")


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings matching `FINDING_SCHEMA`, 40% of which are secrets."""
    generator = _FindingGenerator(seed)
    return literal_table(
        spark, [generator.finding(i % 5 < 2) for i in range(n_findings)], FINDING_SCHEMA
    )


class _FindingGenerator(random.Random):
    def finding(self, is_secret: bool) -> tuple[str, str, str, str, bool]:
        (before, after), value = self._secret() if is_secret else self._look_alike()
        parts = (
            f"{self._words(6, ' ')} {before}",
            value,
            f"{after} {self._words(6, ' ')}",
        )
        if self.random() < 0.05 and set(value) <= set(_HEX + string.ascii_lowercase):
            parts = map(str.upper, parts)
        likely_paths = _CONFIG_PATHS if is_secret else _EXAMPLE_PATHS
        return (
            *parts,
            self.choice(
                _OTHER_PATHS * 4 + _CONFIG_PATHS + _EXAMPLE_PATHS + likely_paths
            ),
            is_secret,
        )

    def _secret(self) -> tuple[tuple[str, str], str]:
        assignment = self._assignment(_CREDENTIAL_NAMES)
        if self.random() < 0.35:
            prefix, alphabet, length = self.choice(_TOKEN_FORMATS)
            alphabet += string.digits * self.choice((0, 0, 2, 5))
            value = (
                prefix + self._string(alphabet, length, length)
                if self.random() < 0.8
                else self._private_key()
            )
            return self.choice((assignment, ("", ""), ("", ""))), self._with_stray_word(
                value
            )
        if self.random() < 0.4:
            return self._password()
        values = (
            self._string(_HEX, 12, 24),
            self._string(_HEX, 24, 64),
            self._string(_ALPHANUMERIC, 16, 48),
            self._string(
                string.ascii_letters + string.ascii_lowercase * self.randint(0, 2),
                16,
                40,
            ),
            self._string(self.choice((string.digits, string.digits * 2 + _HEX)), 8, 24),
            self._string(_BASE64, 24, 88),
            self._string(_ALPHANUMERIC + "!#$%@", 8, 20),
            self._string(string.ascii_lowercase + string.digits, 10, 32),
        )
        other_contexts = (
            ("Authorization: Bearer ", ""),
            ("the password is ", ""),
            ("postgres://app:", "@db.invalid/main"),
        )
        return self.choice((assignment,) * 12 + other_contexts), self._with_stray_word(
            self.choice(values)
        )

    def _private_key(self) -> str:
        label = self.choice(
            ("{}", "RSA {}", "EC {}", "OPENSSH {}", "PGP {} BLOCK")
        ).format("PRIVATE KEY")
        encryption_headers = [
            "Proc-Type: 4,ENCRYPTED",
            f"DEK-Info: AES-128-CBC,{self._string(_HEX.upper(), 32, 32)}",
            "",
        ]
        body = [
            self._string(_BASE64, 64, 64) for _ in range(self.choice((1, 3, 8, 25)))
        ]
        lines = [
            f"-----BEGIN {label}-----",
            *self.choice(([], [], encryption_headers)),
            *body,
            f"-----END {label}-----",
        ]
        return self.choice(("\n", "\n", "\\n")).join(lines)

    def _password(self) -> tuple[tuple[str, str], str]:
        """Generate a password of varying length and character set, in a context that clearly marks it as a secret."""
        special_chars = self.choice(
            (
                "",
                "!#$%&*?:",
                string.punctuation.translate(str.maketrans("", "", "\"'`\\/<>")),
            )
        )
        value = self._string(
            _ALPHANUMERIC + special_chars,
            *self.choice(((5, 8), (7, 12), (12, 40), (40, 900))),
        )
        return (
            self.choice(
                (self._assignment(_PASSWORD_NAMES),) * 5
                + (("ftp://app:", "@files.invalid"),)
            ),
            value,
        )

    def _with_stray_word(self, value: str) -> str:
        """Occasionally replace the end of `value` with a short word, since real secrets can contain words by chance."""
        return (
            value[:-3] + self.choice(("key", "user", "data"))
            if self.random() < 0.1
            else value
        )

    def _look_alike(self) -> tuple[tuple[str, str], str]:
        no_context = ("", "")
        plain = self._assignment(_PLAIN_NAMES)
        credential = self._assignment(_CREDENTIAL_NAMES)
        identifier = self._assignment(_IDENTIFIER_NAMES)
        inline_identifier = (f"{self.choice(_IDENTIFIER_NAMES)} ", "")
        (prefix, _, length), misleading = self.choice(_TOKEN_FORMATS), self._assignment(
            _MISLEADING_NAMES
        )
        false_positives = (
            ((identifier, inline_identifier, no_context), self._string(_HEX, 16, 64)),
            ((identifier, inline_identifier), self._string(_BASE64, 20, 88)),
            (
                (identifier, inline_identifier, plain, no_context),
                str(uuid.UUID(int=self.getrandbits(128))),
            ),
            ((identifier, plain, no_context), self._string(string.digits, 10, 20)),
            (
                (plain, no_context, credential),
                self._words(3, " ").title().replace(" ", "")
                + self.choice(("", "2", "V1")),
            ),
            (
                (plain, no_context),
                self.choice("-_/").join(
                    [*self.choices(_WORDS, k=3), self._string(string.digits, 1, 8)]
                ),
            ),
            (
                (plain, no_context),
                self.choice((str.lower, str.upper))(
                    self._words(self.randint(2, 4), "")
                ),
            ),
            ((credential,), self.choice(_PLACEHOLDERS)),
            (
                (credential,),
                self.choice(("${@}", "$@", "{{@}}", "<@>")).replace(
                    "@", self._variable_name()
                ),
            ),
            (
                (credential, no_context),
                self.choice(
                    (prefix + self.choice("xX0") * length, self.choice(_WORDS))
                ),
            ),
            (
                (misleading,),
                self.choice(
                    (
                        self._words(self.randint(1, 2), "_"),
                        self._string(string.digits, 1, 5),
                    )
                ),
            ),
            (
                (credential, misleading),
                self._words(self.randint(2, 7), " ").capitalize(),
            ),
            (
                (misleading, ("password: ", ""), ("mailto:", "@mail.invalid")),
                self._invented_word(),
            ),
        )
        contexts, value = self.choice(false_positives)
        return self.choice(contexts), value

    def _assignment(self, names: list[str]) -> tuple[str, str]:
        name = self.choice((str, str, str.upper))(self.choice(names))
        quote = self.choice(("", "", '"', "'"))
        if self.random() < 0.08:
            return f"<{name}>", f"</{name}>"
        return (
            name + self.choice(("=", " = ", ": ", '": ', " => ", " := ")) + quote,
            quote,
        )

    def _variable_name(self) -> str:
        return "_".join(
            self._invented_word() for _ in range(self.randint(1, 3))
        ).upper()

    def _invented_word(self) -> str:
        return self.choice((str, str, str.capitalize))(
            self._string(string.ascii_lowercase, 1, 9)
        )

    def _string(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _words(self, count: int, separator: str) -> str:
        return separator.join(self.choices(_WORDS, k=count))
