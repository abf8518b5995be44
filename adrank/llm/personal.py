"""Personal data and secrets in texts: patterns propose spans, checksums confirm them, nearby words raise their score."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from adrank.llm.arrays import let, sums_before, total

#: Characters before and after a span that are searched for context words.
NEAR = 40
#: Score from which a span counts.
LEAST = 0.5


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def of(number: Column) -> Column:
        def worth(i: Column) -> Column:
            digit = F.substring(number, -i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

        return total(F.transform(F.sequence(F.lit(1), F.length(number)), worth)) % 10 == 0

    return let(number, of)


def mod_97(account: Column) -> Column:
    """Whether an international account number passes its check: letters count from A = 10, the first four come last."""

    def step(rest: Column, c: Column) -> Column:
        value = F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


class Kind(NamedTuple):
    """``hint``: what every text with a span of this kind matches; it is cheap to test."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""


def _card(found: Column) -> Column:
    return let(digits(found), lambda d: F.when(F.length(d).between(16, 19), luhn(d)).otherwise(False))


#: Quantifiers are possessive where the next character can't match them, which keeps long runs in linear time.
KINDS = [
    Kind(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda found: found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))(?:\.|\z)){4}\z"),
    ),
    Kind("card", "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", "[0-9](?:[ -]?[0-9])++", _card),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda found: F.length(digits(found)).between(8, 15)),
    Kind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
        mod_97,
    ),
    Kind(
        "local_phone",
        "[0-9]{3}",
        r"(?<![+0-9A-Za-z.-])\(?[0-9]{2,5}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9A-Za-z-])",
        lambda found: F.length(digits(found)).between(8, 12),
        0.3,
        "phone|tel|call|fax|mobile|mobil|móvil",
    ),
    Kind(
        "social_security",
        "[0-9]{3}-[0-9]{2}-",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda found: ~found.rlike("^(?:000|666|9)|-00-|-0000"),
        0.4,
        "ssn|social security",
    ),
    Kind(
        "access_key",
        "A[KS]IA|gh[oprsu]_|xox[abprs]-|PRIVATE KEY",
        r"(?<![A-Za-z0-9])(?:A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}+"
        r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----)(?![A-Za-z0-9])",
        lambda found: F.lit(True),
    ),
    Kind(
        "secret",
        "[A-Za-z0-9+/_=-]{20}",
        r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
        lambda found: found.rlike("[A-Za-z]") & found.rlike("(?:[0-9][^0-9]*+){3}"),
        0.3,
        "secret|password|passwd|token|credential|bearer|api.?key|access.?key",
    ),
]


def spans(text: Column, kind: Kind) -> Column:
    """Array of ``(kind, start, end, score)`` in code points, end exclusive.

    A context word close to a span adds half a point to its kind's score. A null text has no spans.
    """

    def of(found: Column) -> Column:
        between = F.split(text, kind.pattern, -1)
        return let(between, lambda between: let(
            sums_before(F.transform(found, lambda f, i: F.length(f) + F.length(F.get(between, i)))),
            lambda before: F.filter(
                F.transform(found, lambda f, i: _scored(f, F.get(before, i), F.get(between, i), F.get(between, i + 1))),
                lambda s: s["score"] >= LEAST,
            ),
        ))

    def _scored(found: Column, before: Column, left: Column, right: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            near = F.lower(F.concat_ws(" ", F.right(left, F.lit(NEAR)), F.left(right, F.lit(NEAR))))
            score = score + F.when(near.rlike(kind.context), 0.5).otherwise(0.0)
        start = before + F.length(left)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            start.alias("start"),
            (start + F.length(found)).alias("end"),
            F.when(kind.valid(found), score).otherwise(0.0).alias("score"),
        )

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(text.rlike(kind.hint), let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), of)).otherwise(none)


def personal_data(text: Column, kinds: list[Kind] = KINDS) -> Column:
    """All spans of all kinds, in the order of ``kinds`` and then of their place."""
    return F.concat(*(spans(text, kind) for kind in kinds))


def of_kinds(found: Column, kinds: list[str]) -> Column:
    return F.filter(found, lambda s: s["kind"].isin(kinds))


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
