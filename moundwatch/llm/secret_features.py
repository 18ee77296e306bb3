"""Regex patterns for secret candidates, and the features a random forest uses to filter out false positives."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the context window on each side of a candidate, in characters.
CONTEXT_CHARS = 48

# No pattern limits the length of a value. To keep scanning linear in the text length, each pattern is possessive and
# only consumes past its next possible start position if it goes on to match.
_KEY_LABEL = r"[A-Z0-9 ]*?PRIVATE KEY(?: BLOCK)?-----"
_KEY_LINE = r"(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*+|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/]++=++"
# Matches a private key from BEGIN to END regardless of content. If END is missing, matches its headers and Base64 lines.
_PEM_BLOCK = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
    rf"|(?:(?:\s|\\[nr])*+(?:{_KEY_LINE}))*+)"
)
_CREDENTIAL_NAME = (
    r"(?<=(?i:pass|pwd|secret|token|key|credential|auth(?!or(?!i[sz])))[\w-]{0,24})"
)
_ASSIGNMENT_OPERATOR = r"""(?:\\?["'])?+\s*+(?::=|=>|[=:](?![=:]))"""
_AUTH_SCHEME = r"(?:(?i:bearer|basic|token) ++)?+"
# Don't match prose containing a long token or an assignment as one value, so that those are scored separately.
_INNER_SPACE = r" (?![\w+/-]{16}|\w++=)"
# A value following a credential name is matched in full, regardless of content. Each entry is a (prefix, value) pair
# of patterns, for values in escaped quotes, in quotes, between tags, or unquoted up to a space or the next parameter.
_NAMED_VALUES = (
    (
        rf'{_ASSIGNMENT_OPERATOR}\s*+\\"{_AUTH_SCHEME}',
        rf'(?:[^\\\n ]++|{_INNER_SPACE})++(?=\\")',
    ),
    *(
        (
            rf"{_ASSIGNMENT_OPERATOR}\s*+{quote}{_AUTH_SCHEME}",
            rf"(?:[^{quote}\\\n ]++|\\.|{_INNER_SPACE})++(?={quote})",
        )
        for quote in "\"'`"
    ),
    (r">\s*+", rf"(?:[^<> ]++|{_INNER_SPACE})++(?=</)"),
    (
        rf"{_ASSIGNMENT_OPERATOR}[ \t]*+{_AUTH_SCHEME}",
        r"""(?![>\\])(?:[^\s"'`,;&]++|[,;&](?![\s"']|\w++=|$))++""",
    ),
)
_URL_USER = r"://[^\s:/@]{0,15}+:"
_GENERIC_VALUES = (
    _PEM_BLOCK,
    # The password in user:password@host
    r"(?<=:)[^\s:/@]++(?=@)",
    # A value assigned to any name
    r"""(?=[^\s"'/=])(?<=[=:]|[=:][ "']|[=:] ["'])[^\s"',;:?&=]{8,}+=*+(?![^\s"',;&])""",
    # A JWT, or any long token with a digit or an internal uppercase letter
    r"(?<![\w+/-])(?=[\w+/-]{16})"
    r"(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|(?=[A-Za-z_+/-]*?(?:[0-9]|[a-z][A-Z])|[A-Z]{16})[\w+/-]++(?:==?+(?!\S))?)",
)
_NAMED_VALUE_PATTERN = "|".join(
    f"{prefix}(?:{_PEM_BLOCK}|{value})" for prefix, value in _NAMED_VALUES
)
# Matches a candidate with an optional prefix (`PREFIX_PATTERN`). The leading lookarounds fail fast at most positions.
CANDIDATE_PATTERN = (
    rf"""(?<=\w)(?=\\?["']?\s*+[=:>]){_CREDENTIAL_NAME}(?:{_NAMED_VALUE_PATTERN})"""
    rf"""|{_URL_USER}[^\s/"'<>]+(?=@)"""
    rf"""|(?<![A-Za-z0-9])(?:(?<=:)|(?=\S{{8}}))(?:{"|".join(_GENERIC_VALUES)})"""
)
PREFIX_PATTERN = (
    rf"\A(?:{'|'.join([_URL_USER, *(prefix for prefix, _ in _NAMED_VALUES)])})"
)

# Prefixes of well-known credential formats.
_KNOWN_FORMAT = r"^(?:A[KS]IA|gh[opsu]_|github_pat_|glpat-|xox[abp]-|[sr]k_live_|sk-|AIza|hf_|npm_|eyJ|-----BEGIN)"
# Words that are common in placeholders and code identifiers but rare in random strings.
_DICTIONARY = (
    "access account admin application auth build change client config connection content controller create data "
    "default dummy environ example factory file getenv handler here http index insert internal item key list local "
    "manager message name none null number object password path placeholder process provider public read redacted "
    "replace request required response sample secret server service session setting string system test text token "
    "type update user value version with xxxx your"
).split()
# Values that are entirely a placeholder: a template field, variable, function call, masked string or keyword.
_PLACEHOLDER = (
    r"^(?:<[\w -]+>|\$?\{+[\w .:-]*\}+|\$[A-Z_]+|%s|[a-z_]++(?:\.[A-Za-z_]++)*+[(\[][\w.]*[)\]]?|[*.xX]+|\[[A-Z]+\]"
    r"|(?i:true|false|yes|no|nil|null|none|str|bool|int))$"
)
# Context keywords that indicate a password, any credential, a non-secret identifier, and an example, respectively.
_PASSWORD_WORDS = "password|passwd|passphrase|pwd|(?<![a-z])pass(?![a-z])|secret"
_CREDENTIAL_WORDS = "pass|pwd|secret|token|key|credential|auth|bearer|basic"
_IDENTIFIER_WORDS = r"sha\d|md5|hash|digest|checksum|commit|revision|etag|uuid|(?<![a-z])id\b|version|integrity|order"
_EXAMPLE_WORDS = r"example(?!\.)|sample|placeholder|dummy|fake|replace"
# Paths that typically contain examples or checksums, and paths that typically contain configuration.
_EXAMPLE_PATHS = r"test|example|sample|doc|fixture|readme|\.lock|\.sum"
_CONFIG_PATHS = r"\.env|conf|secret|credential|settings|deploy|\.pem"


def candidate_features(finding: Column) -> dict[str, Column]:
    """Build feature columns from a struct of the candidate's `value`, its `before` and `after` context, and its `path`."""
    value = finding["value"]
    path = F.lower(finding["path"])
    before = F.lower(F.right(finding["before"], F.lit(CONTEXT_CHARS)))
    after = F.lower(F.left(finding["after"], F.lit(CONTEXT_CHARS)))
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?:{keywords})\w*(?:\W+| is\W+)$")

    is_url_password = before.rlike(r"://\S*:$") & after.startswith("@")
    features = {
        "length": length,
        "digit_share": match_rate("[0-9]"),
        "capital_share": match_rate("[A-Z]"),
        "punctuation_share": match_rate(r"[-_./ ]"),
        "space_share": match_rate(r"\s"),
        "template_share": match_rate(r"[<>{}()\[\]*]|[^\x00-\x7F]"),
        "letter_digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeat_transitions": match_rate(r"(.)(?=\1{5})"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(value), "|".join(_DICTIONARY), ""))
        / length,
        "known_format": value.rlike(_KNOWN_FORMAT),
        "stand_in": value.rlike(_PLACEHOLDER),
        "plain_words": value.rlike("^[A-Z]?[a-z]{0,15}+(?:[ _-][a-z]++)*+$"),
        "enclosed": before.rlike("""["'`>]$""") & after.rlike(r"""^\\?["'`<]"""),
        "example_path": path.rlike(_EXAMPLE_PATHS),
        "settings_path": path.rlike(_CONFIG_PATHS),
        "password_word_before": before.rlike(rf"(?:{_PASSWORD_WORDS})\W+$")
        | is_url_password,
        "credential_word_before": is_preceded_by(_CREDENTIAL_WORDS) | is_url_password,
        "identifier_word_before": is_preceded_by(_IDENTIFIER_WORDS),
        "example_word_near": F.concat_ws(" ", before, after).rlike(_EXAMPLE_WORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
