"""Format-preserving pseudonymization of PII, using only Spark SQL functions.

Candidates are matched with a regex lookahead, so they may overlap, and all are validated before
overlaps are resolved. An invalid match can therefore never hide a real value. Each selected value
is encoded as a mixed-radix array of symbols, permuted by a keyed Feistel network, and written back
in its original format with recomputed check digits. Because the mapping is a permutation, equal
values get equal pseudonyms across documents and distinct values never collide, so records stay
linkable without a lookup table. A date or number gets the same pseudonym regardless of formatting.

Anyone with the key can reverse the mapping, and small domains such as dates are vulnerable to
frequency analysis: this is pseudonymization, not anonymization.
"""

import hashlib
import hmac
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.evaluation import let
from paperkite.llm import text_spans

ROUNDS = 10

# Takes equal-length arrays of symbols and their radices, and returns the permuted symbols.
Permutation = Callable[[Column, Column], Column]

_MONTH = (
    "(?i:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?"
    "|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)
# Tried in order, so an ambiguous slash-separated date is parsed month first.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
    "yyyy年MM月dd日",
    "yyyy年M月d日",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "MMMM d yyyy",
    "MMM d yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
)
_DATE_FIELDS = {
    "yyyy": r"\d{4}",
    "MMMM": "(?i:May|[a-z]{4,})",
    "MMM": "(?i:[a-z]{3})",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
# The years 1900 to 2099 contain exactly 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_UNISSUED_SSN_AREA = 666
# Leading digits used by payment card networks.
_CARD_PREFIX = "(?=[3-6]|2[2-7])"
# Inclusive character ranges. Each email character is permuted within its own range.
_ALPHABETS = ("09", "az", "AZ", "ая", "АЯ", "αω", "一龥")
_LETTER = "A-Za-zÀ-ɏΆ-ώЀ-ӿ"
# Must exceed the longest match of any format plus its lookahead.
_MATCH_WINDOW_BYTES = 1280
# Countries in the ISO 13616 registry, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def feistel(symbols: Column, radices: Column, key: str) -> Column:
    """Apply a keyed Feistel permutation to an array of at least two symbols, each below its radix.

    The two halves are the even and odd indices. Each round adds a keyed SHA-256 of one half to the
    other, element-wise and modulo the radix, so every round is invertible.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(
            state, lambda _, index: index % 2 != round_index % 2
        ).cast("string")

        def shift_symbol(symbol: Column, index: Column) -> Column:
            digest = F.sha2(
                F.concat_ws("|", F.lit(key), round_index, index, other_half), 256
            )
            offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = ((symbol + offset) % radices[index]).cast("int")
            return F.when(index % 2 == round_index % 2, shifted).otherwise(symbol)

        return F.transform(state, shift_symbol)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols, apply_round)


def _extract_numbers(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<int>")


def _extract_digits(text: Column) -> Column:
    return _extract_numbers(text, r"\d")


def _permute_digits(digits: Column, permute: Permutation) -> Column:
    return let(
        digits,
        lambda symbols: permute(symbols, F.array_repeat(F.lit(10), F.size(symbols))),
    )


def _interleave(segments: Column, values: Column) -> Column:
    """Concatenate n text segments with n - 1 values inserted between them."""
    return F.array_join(
        F.zip_with(segments, values, lambda segment, x: F.concat_ws("", segment, x)), ""
    )


def _replace_digits(text: Column, digits: Column) -> Column:
    """Replace each digit in the text with the corresponding element of ``digits``."""
    return _interleave(F.split(text, r"\d"), digits.cast("array<string>"))


def _luhn_check_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return F.when(index % 2 == 0, doubled).otherwise(digit)

    terms = F.transform(F.reverse(digits), weight_digit)
    return F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, term: acc + term), 10)


def _pseudonymize_card(text: Column, permute: Permutation) -> Column:
    """Pseudonymize a card number, preserving the leading network digit and Luhn validity."""

    def build_pseudonym(digits: Column) -> Column:
        n_digits = F.size(digits)
        middle = _permute_digits(F.slice(digits, 2, n_digits - 2), permute)
        payload = F.concat(F.slice(digits, 1, 1), middle)
        new_digits = let(
            payload, lambda symbols: F.array_append(symbols, _luhn_check_digit(symbols))
        )
        is_valid = (
            _luhn_check_digit(F.slice(digits, 1, n_digits - 1)) == digits[n_digits - 1]
        )
        return F.when(is_valid, _replace_digits(text, new_digits))

    return let(_extract_digits(text), build_pseudonym)


def _iban_pattern() -> str:
    """Build the IBAN regex, with per-country lengths so a trailing word cannot break the checksum."""
    country_patterns = [
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    fallback_pattern = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{0,2}\d)?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})"


def _iban_remainder(text: Column) -> Column:
    """Compute the ISO 7064 mod-97 remainder after moving the first four characters to the end."""
    rearranged = F.regexp_replace(text, "^(.{4})(.*)", "$2$1")

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(
        F.regexp_extract_all(rearranged, F.lit(r"\w"), 0), F.lit(0), update_remainder
    )


def _pseudonymize_iban(text: Column, permute: Permutation) -> Column:
    """Pseudonymize an IBAN, preserving the country code and any letters in the bank code."""
    country = F.substring(text, 1, 2)
    account = F.substr(text, F.lit(5))

    def with_check_digits(bban: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), bban))
        return F.format_string("%s%02d%s", country, check_digits, bban)

    new_account = _replace_digits(
        account, _permute_digits(_extract_digits(account), permute)
    )
    return F.when(_iban_remainder(text) == 1, let(new_account, with_check_digits))


def _pseudonymize_phone(text: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number of 8 to 15 digits.

    The country code, trunk zero or Chinese mobile prefix is preserved.
    """
    mobile_prefix = r"(?:\+86[ -]?)?1[3-9](?=(?:[ -]?\d){9}$)"
    prefix = F.regexp_extract(
        text, rf"^({mobile_prefix}|\+\d{{1,3}}(?!\d)|\+[17]|\+\d\d|\(?0)?", 0
    )
    rest = F.substr(text, F.length(prefix) + 1)
    pseudonym = F.concat(
        prefix, _replace_digits(rest, _permute_digits(_extract_digits(rest), permute))
    )
    return F.when(F.size(_extract_digits(text)).between(8, 15), pseudonym)


def _pseudonymize_ssn(text: Column, permute: Permutation) -> Column:
    """Map an SSN to an issuable one: no all-zero part, and no area of 666 or above 899."""
    area, group, serial = (_extract_numbers(text, r"\d+")[index] for index in range(3))
    is_valid = (
        area.between(1, 899) & (area != _UNISSUED_SSN_AREA) & (group > 0) & (serial > 0)
    )
    symbols = F.array(
        area - 1 - (area > _UNISSUED_SSN_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= _UNISSUED_SSN_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(is_valid, let(permute(symbols, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(text: Column, permute: Permutation) -> Column:
    octets = _extract_numbers(text, r"\d+")
    new_octets = permute(octets, F.lit([256] * 4)).cast("array<string>")
    return F.when(F.array_max(octets) < 256, F.array_join(new_octets, "."))


def _pseudonymize_date(text: Column, permute: Permutation) -> Column:
    """Map a date to a valid date in the years 1900 to 2099, preserving its format."""
    first_day, (_, days_per_block) = F.lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def try_parse(date_format: str) -> Column:
        day = F.when(
            text.rlike(_date_format_to_regex(date_format)),
            F.try_to_date(text, date_format),
        )
        return F.when(
            day.isNotNull(),
            F.struct(day.alias("day"), F.lit(date_format).alias("layout")),
        )

    def build_pseudonym(parsed: Column) -> Column:
        day_offset = F.datediff(parsed["day"], first_day)
        symbols = F.array(
            F.floor(day_offset / days_per_block).cast("int"),
            day_offset % days_per_block,
        )

        def format_date(permuted: Column) -> Column:
            day = F.date_add(first_day, permuted[0] * days_per_block + permuted[1])
            formatted = F.call_function("date_format", day, parsed["layout"])
            case_variants = (
                F.when(text == to_case(text), to_case(formatted))
                for to_case in (F.lower, F.upper)
            )
            return F.coalesce(*case_variants, formatted)

        return F.when(
            parsed.isNotNull(),
            let(permute(symbols, F.lit(list(_DAY_RADICES))), format_date),
        )

    return let(F.coalesce(*map(try_parse, _DATE_FORMATS)), build_pseudonym)


def _date_format_to_regex(date_format: str) -> str:
    """Convert a date format to a regex pre-check, since Spark raises on some near matches."""
    fields = "|".join(_DATE_FIELDS)
    return (
        "^"
        + re.sub(fields, lambda field: _DATE_FIELDS[field[0]], re.escape(date_format))
        + "$"
    )


def _pseudonymize_email(text: Column, permute: Permutation) -> Column:
    """Permute the local part's letters and digits, preserving script, case, punctuation and domain.

    Accented letters are left unchanged, like punctuation.
    """
    local_part = F.substring_index(text, "@", 1)
    domain = F.substring_index(text, "@", -1)

    def map_by_alphabet(
        code: Column, value_fn: Callable[[int, int], int], default: Column
    ) -> Column:
        ranges = [tuple(map(ord, alphabet)) for alphabet in _ALPHABETS]
        return F.coalesce(
            *(F.when(code.between(*bounds), value_fn(*bounds)) for bounds in ranges),
            default,
        )

    def get_base(code: Column) -> Column:
        return map_by_alphabet(code, lambda first, _: first, code)

    def get_radix(code: Column) -> Column:
        return map_by_alphabet(code, lambda first, last: last - first + 1, F.lit(1))

    def build_pseudonym(codes: Column) -> Column:
        symbols = F.transform(codes, lambda code: code - get_base(code))
        permuted = let(
            F.transform(codes, get_radix), lambda radices: permute(symbols, radices)
        )
        hex_units = F.zip_with(
            codes, permuted, lambda code, x: F.format_string("%04x", get_base(code) + x)
        )
        return F.concat(
            F.decode(F.unhex(F.array_join(hex_units, "")), "UTF-16BE"),
            F.lit("@"),
            domain,
        )

    return let(
        F.transform(F.regexp_extract_all(local_part, F.lit("."), 0), F.ascii),
        build_pseudonym,
    )


@dataclass(frozen=True)
class PiiFormat:
    """A regex for one format of a PII kind.

    ``not_after`` acts as a negative lookbehind on up to two preceding characters.
    """

    kind: str
    pattern: str
    not_after: str = "(?!)"


# The pseudonymizer for each PII kind. Each returns null if the value fails validation.
PSEUDONYMIZERS: dict[str, Callable[[Column, Permutation], Column]] = {
    "email": _pseudonymize_email,
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "ip_address": _pseudonymize_ip_address,
    "ssn": _pseudonymize_ssn,
    "date": _pseudonymize_date,
    "phone": _pseudonymize_phone,
}

_SEPARATOR = r"[ \u00a0-]"
_CARD = rf"\d{{13,19}}(?!\.\d)|\d{{4}}(?:(?:{_SEPARATOR}\d{{4}}){{3}}|{_SEPARATOR}\d{{6}}{_SEPARATOR}\d{{4,5}})"
_LONG_CARD = rf"(?:\d{{4}}{_SEPARATOR}){{4}}\d{{1,3}}"
_PHONE_DIGIT = r"(?:(?:[ .-]|[ .-]?\(|\) ?)?\d)"

# Overlapping valid matches are resolved by format order, then longest match, then latest start.
# Long card numbers take priority only for UnionPay; otherwise the extra digits are likely a CVV.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?:[\w{_LETTER}.%+-]{{1,64}}+|[一-龥]{{1,4}}+)"
        rf"@(?:[{_LETTER}0-9-]{{1,63}}\.){{1,8}}(?:[A-Za-z]{{2,24}}|[а-я]{{2,8}})",
    ),
    PiiFormat("iban", _iban_pattern()),
    PiiFormat("card", f"(?=62){_LONG_CARD}", r"\+"),
    PiiFormat("card", f"{_CARD_PREFIX}(?:{_CARD})", r"\+|\d\."),
    PiiFormat("card", f"{_CARD_PREFIX}{_LONG_CARD}", r"\+"),
    PiiFormat("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", r"\d\."),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}(?!-\d)", r"\d-"),
    PiiFormat(
        "date",
        r"(?:19|20)\d\d(?:[-/]\d\d[-/]\d\d|年\d\d?月\d\d?日)"
        rf"|(?=[A-Za-z]{{3,9}}+ \d){_MONTH} \d\d?,? (?:19|20)\d\d|\d\d? {_MONTH} (?:19|20)\d\d",
    ),
    PiiFormat("date", r"\d\d?[./]\d\d?[./](?:19|20)\d\d", r"\d[./]"),
    PiiFormat("date", r"\d\d-\d\d-(?:19|20)\d\d", r"\d-"),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+1 \d{3} \d{3} \d{4}"
        r"|\+\d{8,15}",
    ),
    PiiFormat(
        "phone", r"(?:\+86[ -]?)?1[3-9]\d(?:\d{8}(?!\.\d)|[ -]\d{4}[ -]\d{4})", r"\d\."
    ),
    PiiFormat("phone", rf"\+\d{_PHONE_DIGIT}{{7,14}}(?<=\d\d)"),
    # Fallback for short numbers, where the previous format would consume part of the next value.
    PiiFormat("phone", rf"\+\d{_PHONE_DIGIT}{{7,10}}(?<=\d\d)(?= \d)"),
    PiiFormat("phone", r"0\d{2,4}[ -]\d{3,4}[ -]\d{4}|0\d(?:[ .]\d\d){4}"),
    PiiFormat(
        "card", rf"(?!{_CARD_PREFIX}|(?:0{_SEPARATOR}?){{13}})(?:{_CARD})", r"\+|\d\."
    ),
)

# Word boundaries: a match cannot adjoin letters or digits, except that a time may follow a date.
STARTS_APART = r"(?<!\w)"
ENDS_APART = r"(?:(?!\w)|(?=T\d\d:)|(?<=日))"


def pseudonymize(
    docs: DataFrame,
    key: str,
    column: str = "text",
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> DataFrame:
    """Replace PII in a text column with pseudonyms, in a single pass without a shuffle.

    Adds or overwrites a ``pseudonyms`` column with the ``kind`` and new ``value`` of each
    replacement, in text order. Matches that fail validation, null and empty texts, and all other
    columns are left unchanged. Texts are scanned in full regardless of length. Duplicate rows are
    preserved, and empty input returns no rows. The query plan exposes keys derived from ``key``,
    so treat plans and event logs as secrets too.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    text = F.make_valid_utf8(column)
    spans = F.col("pseudonyms")
    search_text = F.when(F.col(column).rlike("[0-9@]"), text).otherwise("")
    candidates = let(
        search_text, lambda full_text: _find_valid_spans(full_text, formats, key)
    )
    selected_spans = text_spans.resolve_overlaps(
        candidates,
        lambda span: [span["rank"], span["start"] - span["end"], -span["start"]],
    )
    replaced_text = F.when(F.size(spans) > 0, text_spans.replace_spans(text, spans))
    replacements = F.transform(
        spans, lambda span: span.dropFields("start", "end", "rank")
    )
    return docs.withColumn("pseudonyms", selected_spans).withColumns(
        {column: F.coalesce(replaced_text, column), "pseudonyms": replacements}
    )


def _find_valid_spans(text: Column, formats: Sequence[PiiFormat], key: str) -> Column:
    """Return every span that is a valid match for a format, with its ``rank``, kind and pseudonym."""
    combined_pattern = "|".join(fmt.pattern for fmt in formats)
    starts = text_spans.find_match_offsets(
        text, f"{STARTS_APART}(?=(?:{combined_pattern}){ENDS_APART})"
    )

    def extract_contexts(text_bytes: Column) -> Column:
        def extract_context(start: Column) -> Column:
            before = text_spans.decode_byte_range(
                text_bytes, F.greatest(start - 2, F.lit(0)), start
            )
            ahead = text_spans.decode_byte_range(
                text_bytes, start, start + _MATCH_WINDOW_BYTES
            )
            return F.struct(
                start.alias("start"), before.alias("before"), ahead.alias("ahead")
            )

        return F.transform(starts, extract_context)

    def match_all_formats(context: Column) -> Column:
        def match_format(rank: int, fmt: PiiFormat) -> Column:
            matched_text = F.regexp_extract(
                context["ahead"], rf"\A(?:{fmt.pattern}){ENDS_APART}", 0
            )
            is_allowed = ~context["before"].rlike(rf"(?:{fmt.not_after})\z")
            return F.struct(
                context["start"].alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(fmt.kind).alias("kind"),
                F.when(is_allowed, matched_text).alias("value"),
            )

        matches = F.array(
            *(match_format(*ranked_format) for ranked_format in enumerate(formats))
        )
        return F.filter(matches, lambda match: match["value"] != "")

    def pseudonymize_match(match: Column) -> Column:
        kind_branches = (
            F.when(
                match["kind"] == kind, _pseudonymize_value(kind, match["value"], key)
            )
            for kind in dict.fromkeys(fmt.kind for fmt in formats)
        )
        end = match["start"] + F.octet_length(match["value"])
        return match.withField("end", end).withField(
            "value", F.coalesce(*kind_branches)
        )

    candidates = F.flatten(
        F.transform(let(text.cast("binary"), extract_contexts), match_all_formats)
    )
    return F.filter(
        F.transform(candidates, pseudonymize_match),
        lambda span: span["value"].isNotNull(),
    )


def _pseudonymize_value(kind: str, value: Column, key: str) -> Column:
    """Pseudonymize a value using a separate derived key for each PII kind."""
    derived_key = hmac.new(key.encode(), kind.encode(), hashlib.sha256).hexdigest()
    return PSEUDONYMIZERS[kind](value, partial(feistel, key=derived_key))
