"""Find credentials in texts and mask them.

Patterns propose candidates: long strings without blanks, values assigned to a
credential-like name, and private key blocks. Most long strings are no secret,
so a random forest judges each candidate by its length, its character
transitions, how much of it dictionary words cover, whether it is part of a
path, whether it only stands for a value, and the words beside it. The forest is trained from labelled findings.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.forest import Forest, train_forest
from barsmith.llm.tables import batch, row_schema, rows_with_text, text_slices

MASK = "[secret removed]"

#: A private key up to its end mark or, where that is missing, up to its last line of key text.
KEY_BLOCKS = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----BEGIN ).)*?-----END [A-Z ]*PRIVATE KEY-----|(?:\s*+[A-Za-z0-9+/]{16,}+={0,2})*+)", re.DOTALL
)
#: Credentials that no name introduces: in an address, after a user name on a command line, and after "Bearer".
UNNAMED = re.compile(
    r"://[^\s:/@\"'<>]*+:(?P<address>[^\s/@\"'<>]++)@|(?<!\S)(?:-u|--user)[ =][\"']?[^\s:\"']++:(?P<user>[^\s\"']++)"
    r"|(?<![\w.\-])[Bb]earer ++(?P<bearer>[\w.~+/\-]{16,}+={0,2})"
)
LONG_STRINGS = re.compile(r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}={0,2}")
#: A name and the sign that assigns a value to it.
ASSIGNED_NAMES = re.compile(
    r"(?<![\w.\-])(?P<name>(?:(?i:api|access|private|secret) (?=(?i:key)))?+[\w.\-]++)[\"'\])]{0,2}[^\S\n]*+(?::=|=>|==?|:)[^\S\n]*+"
)
#: A value: all between quotes, or up to a blank, a closing quote, a tag, or the next setting.
VALUES = re.compile(
    r"(?:(?i:bearer|basic|token) +)?+(?:\"(?P<double>(?:[^\"\\\n]|\\.){6,}+)\"|'(?P<single>(?:[^'\\\n]|\\.){6,}+)'"
    r"|[\"'`]?+(?P<bare>(?:[^\s\"'`<&;]|[\"'`](?=\w)|<(?!/?[A-Za-z!])|&(?![\w.\-]+=)|;(?!\s|[\w.\- ]+=|\Z)){6,}+))"
)
CREDENTIAL_NAMES = re.compile(
    r"(?i)passw|passphrase|pwd|secret(?!ar)|token(?!i[sz])|(?:api|access|private).?key|credential|auth(?!or(?!i[sz]ation))|bearer"
)

#: Beginnings of keys that well-known services issue.
ISSUED = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk_live_", "rk_live_", "xoxb-", "xoxp-", "npm_", "SG.")
CREDENTIAL_WORDS = re.compile(r"(?i)(password|passwd|pwd|secret|token|api.?key|access.?key|credential|auth|bearer|private)")
OTHER_WORDS = re.compile(r"(?i)(sha\d*|md5|checksum|digest|commit|revision|integrity|uuid|guid|etag|order|invoice|isbn|tracking|build|card)")
#: Words that turn up in identifiers, file names and addresses.
DICTIONARY = re.compile(
    r"(?i)(account|address|application|archive|article|build|class|client|component|config|content|controller|data|default"
    r"|description|document|download|error|event|example|factory|file|filter|function|handler|image|index|info|internal|item|library"
    r"|list|local|manager|message|method|model|module|name|number|object|option|order|package|page|parameter|product|project"
    r"|property|report|request|resource|response|result|sample|section|server|service|session|source|static|status|string|style"
    r"|system|table|template|test|thread|type|update|upload|user|value|version|view|widget|window)"
)
#: Names that count or limit something, such as ``token_count``.
QUANTITIES = re.compile(
    r"(?i)(?:^|[^a-z])(?:count|length|size|limit|max|min|num|number|total|ttl|age|budget|usage|expires|expiry)(?:[^a-z][\w.\-]*)?[\"'\])]*\s*[:=]\s*[\"']?$"
)
#: A sentence that speaks of a credential.
SPOKEN_OF = re.compile(r"(?i)(?<!\w)(?:the|a|an|his|her|its|our|their|one|only|real|best)\s+[a-z]+:\s*$")
#: What stands where a credential would: a remark on it, a type, or code that fetches it.
STAND_INS = re.compile(
    r"(?i)(?:required|optional|invalid|incorrect|missing|expired|changed?|reset|forgotten|hidden|unknown|protected|disabled|enabled|string"
    r"|integer|boolean|number|undefined|default|please|enter|your|must|should|cannot|needed|redacted|removed|example)\b"
    r"|[\[({<$%*]|[a-z_][\w.]*[(\[]|(?:self|this|config|settings|process|os|env|args|request|options|params)\."
)
CLASSES = str.maketrans(
    {**dict.fromkeys(string.ascii_lowercase, "a"), **dict.fromkeys(string.ascii_uppercase, "A"), **dict.fromkeys(string.digits, "0")}
)
MEASURED_CHARS = 4096


def is_plain_word(text: str) -> bool:
    """Letters only, with no capital after the first."""
    return text.isalpha() and text[1:] == text[1:].lower()


def may_hold_candidates(text: str) -> bool:
    """A quick look that rules out most prose before the patterns run."""
    if "=" in text or "PRIVATE KEY" in text or "://" in text or "-u " in text or "--user " in text or (":" in text and CREDENTIAL_NAMES.search(text)):
        return True
    return any(len(w) >= 16 and not is_plain_word(w.strip(".,;:!?")) for w in text.split())


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Places of key blocks, of unnamed credentials, of values assigned to credential names, and of long strings between them."""
    places = [m.span() for m in KEY_BLOCKS.finditer(text)]
    for start, end in _gaps(places, len(text)):
        places += [m.span(m.lastgroup) for m in UNNAMED.finditer(text, start, end)]
    for start, end in _gaps(places, len(text)):
        places += _assigned_values(text, start, end)
    for start, end in _gaps(places, len(text)):
        places += [m.span() for m in LONG_STRINGS.finditer(text, start, end) if not is_plain_word(m[0])]
    return sorted(places)


def _gaps(places: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    places = sorted(places)
    return list(zip([0, *(end for _, end in places)], [*(start for start, _ in places), length], strict=True))


def _assigned_values(text: str, at: int, end: int) -> Iterator[tuple[int, int]]:
    while name := ASSIGNED_NAMES.search(text, at, end):
        at = name.end()
        if CREDENTIAL_NAMES.search(name["name"]) and (value := VALUES.match(text, at, end)):
            at = value.end()
            kind = value.lastgroup
            # a point or comma after a bare value belongs to the sentence
            length = len(value[kind].rstrip(".,:") if kind == "bare" else value[kind])
            if length:
                yield value.start(kind), value.start(kind) + length


def describe(found: str, before: str, after: str) -> list[float]:
    """Numbers that describe one candidate and its surroundings.

    A candidate longer than ``MEASURED_CHARS`` (a key block or an encoded
    file) is described by its length and that many characters.
    """
    text = found[:MEASURED_CHARS]
    kinds = text.translate(CLASSES)
    counts = Counter(text)
    letters = [c in "aeiouyAEIOUY" for c in text if c.isalpha()]
    alternating = sum(a != b for a, b in zip(letters, letters[1:], strict=False)) / max(1, len(letters) - 1)
    around = re.search(r"\S*$", before)[0]
    stand_in, quantity, spoken_of = (m is not None for m in (STAND_INS.match(text), QUANTITIES.search(before), SPOKEN_OF.search(before)))
    assigned = re.search(r"[\w.\- ]*[\"'\])]*\s*[:=]+>?\s*[\"']?$", before)
    return [
        math.log(len(found)),
        kinds.count("0") / len(text),
        kinds.count("A") / len(text),
        -sum(n / len(text) * math.log2(n / len(text)) for n in counts.values()),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / len(text),
        alternating,
        sum(len(w) for w in DICTIONARY.findall(text)) / len(text),
        float(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text) is not None),
        float(text.startswith(ISSUED) or text.startswith("-----BEGIN")),
        float(text.count("/") + around.count("/") + around.count("\\") + 2 * ("://" in around)),
        float(len(CREDENTIAL_WORDS.findall(before))),
        float(len(OTHER_WORDS.findall(before))),
        float(re.search(r"[=:]\s*[\"']?$", before) is not None),
        float(before[-1:] in ("'", '"') and after[:1] in ("'", '"')),
        float(stand_in),
        float("@" in after[:30].split(" ")[0] or "@" in around),
        float(quantity),
        float(spoken_of),
        float(assigned is not None and CREDENTIAL_NAMES.search(assigned[0]) is not None and not (stand_in or quantity or spoken_of)),
        float(re.search(r"(?:://[^\s:/@]*|(?:-u|--user)[ =][\"']?[^\s:]+):$|[Bb]earer +$", before) is not None),
    ]


def surroundings(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[start:end], text[max(0, start - 40) : start], text[end : end + 40]


def sample_findings(n: int = 4000, seed: int = 3) -> list[tuple[str, int, int, int]]:
    """Made-up labelled findings: text, start, end, and 1 for a secret or 0 for a false positive."""
    rng = random.Random(seed)
    hexes = lambda k: "".join(rng.choices("0123456789abcdef", k=k))
    mixed = lambda k, extra="": "".join(rng.choices(string.ascii_letters + string.digits + extra, k=k))
    capitals = lambda k: "".join(rng.choices(string.ascii_uppercase + "234567", k=k))
    word = lambda: "".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
    words = lambda k: " ".join(word() for _ in range(k))
    names = ["account", "report", "image", "session", "user", "order", "template", "module", "version", "client"]
    credential = lambda: rng.choice(["password", "secret", "token", "api_key", "access_key", "auth_token", "client_secret", "Authorization"])
    sign = lambda: rng.choice(["=", " = ", ": ", "=", '="', ' = "', '": "'])
    stand_ins = "required optional invalid incorrect missing expired changed string undefined your_password <password> ${SECRET} ******** [redacted]".split()
    quantities = ["token_count", "max_tokens", "token_limit", "password_length", "total_tokens", "secret-size", "token.ttl", "auth_max_age"]
    calls = ["getToken()", "os.environ['KEY']", "config.secret", "self.password", "request.token", "read_secret(path)", "process.env.TOKEN"]
    secrets = [
        lambda: (f"{credential()}{sign()}", hexes(rng.choice([16, 20, 24, 32, 40, 64]))),
        lambda: (f'{credential()}{sign()}"', mixed(rng.randint(16, 48), "_-")),
        lambda: (f"{words(2)} ", "AKIA" + capitals(16)),
        lambda: (f"{words(1)} ", rng.choice(["ghp_", "glpat-", "sk_live_", "npm_", "AIza"]) + mixed(rng.randint(20, 36))),
        lambda: (f"{credential()}{sign()}", mixed(rng.randint(8, 15), "!$%&#")),
        lambda: (f"{credential()}{sign()}", (word() + word() + word() + "xyz")[: rng.randint(8, 24)]),
        lambda: (f"{credential()}{rng.choice(['=', ': '])}", (word() + word() + word() + word())[: rng.randint(8, 16)]),
        lambda: (f"{credential()}{sign()}", f"{word().title()}{word()}{rng.randint(1, 9999)}{rng.choice(['', '!', '&3', '#', '$x'])}"),
        lambda: (f"https://{word()}.example.com/{rng.choice(['', rng.choice(names)])}?{credential()}=", mixed(rng.randint(8, 40))),
        lambda: ("\n", f"-----BEGIN PRIVATE KEY-----\n{mixed(400, '+/')}{rng.choice(['', chr(10) + '-----END PRIVATE KEY-----'])}"),
        lambda: (f"{rng.choice(['postgres', 'mysql', 'https', 'amqp'])}://{word()}:", rng.choice([word() + word(), mixed(rng.randint(6, 20))])),
        lambda: (f"curl {rng.choice(['-u ', '--user '])}{word()}:", rng.choice([word() + word(), mixed(rng.randint(6, 20))])),
        lambda: (f"{rng.choice(['', 'Authorization: '])}Bearer ", ".".join(mixed(rng.randint(10, 40), "_-") for _ in range(rng.choice([1, 3])))),
    ]
    others = [
        lambda: (f"{rng.choice(['commit', 'sha256', 'md5', 'checksum', 'revision', 'etag'])}{sign()}", hexes(rng.choice([32, 40, 64]))),
        lambda: (f"{words(2)} ", hexes(rng.choice([32, 40]))),
        lambda: (f"{words(2)} ", "".join(rng.choices(string.digits, k=rng.randint(16, 20)))),
        lambda: (f"{rng.choice(['uuid', 'id', words(1)])}{sign()}", "-".join(hexes(k) for k in (8, 4, 4, 4, 12))),
        lambda: (f"https://{word()}.example.com/", "/".join(rng.choices(names, k=3)) + f"/{rng.randint(1, 9999)}"),
        lambda: (f"{words(2)} ", "_".join(rng.choices(names, k=rng.randint(2, 4))) + str(rng.randint(1, 99))),
        lambda: (f"{words(2)} ", "".join(word().title() for _ in range(4)) + str(rng.randint(1, 99)) + "abcd"),
        lambda: (f"{credential()}{sign()}", rng.choice(stand_ins + calls)),
        lambda: (f"{rng.choice(quantities)}{sign()}", str(rng.randint(10**5, 10**9))),
        lambda: (f"{rng.choice(['The', 'the', 'his', 'her', 'a', 'our'])} {rng.choice(['secret', 'password', 'token'])}: ", (word() + word() + word())[:12]),
        lambda: ("data:image/png;base64,", mixed(rng.randint(100, 900), "+/")),
    ]
    found = []
    for i in range(n):
        before, value = rng.choice(secrets if i % 2 else others)()
        before = f"{words(3)} {before}"
        after = '"' if before.endswith('"') else "@db.example.com" if re.search("://[a-z]+:$", before) else ""
        found.append((f"{before}{value}{after} {words(3)}", len(before), len(before) + len(value), i % 2))
    return found


def train_secret_model(findings: list[tuple[str, int, int, int]] | None = None) -> Forest:
    """Train from labelled findings: (text, start, end, label). Without any, made-up ones are used."""
    findings = findings or sample_findings()
    x = np.array([describe(*surroundings(text, start, end)) for text, start, end, _ in findings])
    return train_forest(x, np.array([label for *_, label in findings]))


@dataclass
class Finding:
    start: int
    end: int
    probability: float


def scan_text(text: str, model: Forest) -> list[Finding]:
    """All candidates of a text with the probability that each is a secret."""
    if not may_hold_candidates(text):
        return []
    places = find_candidates(text)
    if not places:
        return []
    scores = model.predict(np.array([describe(*surroundings(text, *p)) for p in places]))
    return [Finding(*place, float(score)) for place, score in zip(places, scores, strict=True)]


def mask_text(text: str, found: list[Finding]) -> str:
    parts, at = [], 0
    for f in found:
        if f.probability >= 0.5:
            parts += [text[at : f.start], MASK]
            at = f.end
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, model: Forest, carry: list[str] | None = None) -> DataFrame:
    """Judge the credential candidates of every text and mask the secrets.

    Returns ``row`` (a struct of the input columns, or of those in ``carry``),
    ``findings`` (``start`` and ``end`` in characters from 0, ``probability``)
    and ``masked``, the text with every finding of probability 0.5 or more
    replaced; it is null where that changes nothing. Null texts have no
    findings.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    finding = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            decoded = [(t or b"").decode() for t in texts]
            found = [scan_text(t, shared.value) for t in decoded]
            masked = [mask_text(t, f) if any(x.probability >= 0.5 for x in f) else None for t, f in zip(decoded, found, strict=True)]
            yield batch(
                rows.column("row"),
                findings=pa.array([[vars(x) for x in f] for f in found], pa.list_(finding)),
                masked=pa.array(masked, pa.string()),
            )

    rows = rows_with_text(docs, carry)
    added = "findings array<struct<start: int, end: int, probability: double>>, masked string"
    return rows.mapInArrow(scan, row_schema(rows, added))
