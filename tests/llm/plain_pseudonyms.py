"""Pure-Python reference for pseudonymization that tries every PII format at every text offset."""

import hashlib
import hmac
import re
from datetime import date, datetime, timedelta

from paperkite.llm.pseudonyms import ENDS_APART, PII_FORMATS, ROUNDS, STARTS_APART

ALPHABETS = [
    range(ord(a), ord(b) + 1) for a, b in ("09", "az", "AZ", "ая", "АЯ", "αω", "一龥")
]
SSN_AREA_NUMBERS = [area for area in range(1, 900) if area != 666]
DATE_FORMATS = [
    *(
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%-m/%-d/%Y",
        "%-d/%-m/%Y",
        "%d.%m.%Y",
    ),
    *("%-d.%-m.%Y", "%d-%m-%Y", "%m-%d-%Y", "%Y年%m月%d日", "%Y年%-m月%-d日"),
    *("%B %-d, %Y", "%b %-d, %Y", "%B %-d %Y", "%b %-d %Y", "%-d %B %Y", "%-d %b %Y"),
]
MIN_DATE = date(1900, 1, 1)


def extract_digits(text):
    return [int(digit) for digit in re.findall(r"\d", text)]


def luhn_holds(text):
    digits = extract_digits(text)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_holds(text):
    rearranged = (text[4:] + text[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1


def permute_symbols(symbols, radices, key):
    symbols = list(symbols)
    for round_index in range(ROUNDS):
        other_half = symbols[1 - round_index % 2 :: 2]
        for position in range(round_index % 2, len(symbols), 2):
            digest = hashlib.sha256(
                f"{key}|{round_index}|{position}|{other_half}".encode()
            ).hexdigest()
            symbols[position] = (symbols[position] + int(digest[:15], 16)) % radices[
                position
            ]
    return symbols


def pseudonymize_digits(text, key):
    replacements = iter(permute_symbols(extract_digits(text), [10] * len(text), key))
    return re.sub(r"\d", lambda _: str(next(replacements)), text)


def card(text, key):
    payload = text[0] + pseudonymize_digits(text[1:-1], key)
    return luhn_holds(text) and next(
        filter(luhn_holds, (f"{payload}{check_digit}" for check_digit in range(10)))
    )


def iban(text, key):
    account = pseudonymize_digits(text[4:], key)
    candidates = (
        f"{text[:2]}{check_digits:02d}{account}" for check_digits in range(2, 99)
    )
    return iban_holds(text) and next(filter(iban_holds, candidates))


def phone(text, key):
    mobile_match = re.fullmatch(r"((?:\+86[ -]?)?1[3-9])(?:[ -]?\d){9}", text)
    prefix = (mobile_match or re.match(r"(\+\d{1,3}\b|\+[17]|\+\d\d|\(?0|)", text))[1]
    return 8 <= len(extract_digits(text)) <= 15 and prefix + pseudonymize_digits(
        text[len(prefix) :], key
    )


def ssn(text, key):
    area, group, serial = map(int, text.split("-"))
    if area in SSN_AREA_NUMBERS and group and serial:
        symbols = [SSN_AREA_NUMBERS.index(area), group - 1, serial - 1]
        area, group, serial = permute_symbols(symbols, [898, 99, 9999], key)
        return f"{SSN_AREA_NUMBERS[area]:03d}-{group + 1:02d}-{serial + 1:04d}"


def ip_address(text, key):
    octets = list(map(int, text.split(".")))
    return max(octets) < 256 and ".".join(
        map(str, permute_symbols(octets, [256] * 4, key))
    )


def day(text, key):
    is_zero_padded = not re.search(r"(?a)\b\d\b", text)
    for date_format in (fmt for fmt in DATE_FORMATS if is_zero_padded or "%-" in fmt):
        try:
            parsed_date = datetime.strptime(text, date_format.replace("%-", "%")).date()
        except ValueError:
            continue
        block, offset = permute_symbols(
            divmod((parsed_date - MIN_DATE).days, 4297), [17, 4297], key
        )
        formatted = (MIN_DATE + timedelta(block * 4297 + offset)).strftime(date_format)
        return (
            formatted.lower()
            if text.islower()
            else formatted.upper() if text.isupper() else formatted
        )


def email(text, key):
    local_part, domain = text.split("@")
    alphabets = [
        next((x for x in ALPHABETS if code_point in x), [code_point])
        for code_point in map(ord, local_part)
    ]
    symbols = permute_symbols(
        [ord(char) - alphabet[0] for char, alphabet in zip(local_part, alphabets)],
        list(map(len, alphabets)),
        key,
    )
    return (
        "".join(chr(alphabet[symbol]) for alphabet, symbol in zip(alphabets, symbols))
        + f"@{domain}"
    )


PSEUDONYMIZERS_BY_KIND = {
    fn.__name__: fn for fn in (card, iban, phone, ssn, ip_address, email)
} | {"date": day}


def pseudonymize_text(text, key):
    valid_matches = []
    for priority, pii_format in enumerate(PII_FORMATS):
        derived_key = hmac.new(
            key.encode(), pii_format.kind.encode(), hashlib.sha256
        ).hexdigest()
        for match in re.finditer(
            f"(?a){STARTS_APART}(?=({pii_format.pattern}){ENDS_APART})", text
        ):
            start, end = match.span(1)
            is_allowed = not re.search(
                rf"(?:{pii_format.not_after})\Z", text[max(start - 2, 0) : start]
            )
            if is_allowed and (
                pseudonym := PSEUDONYMIZERS_BY_KIND[pii_format.kind](
                    match[1], derived_key
                )
            ):
                valid_matches.append((priority, start - end, -start, pseudonym))
    segments, replaced_positions = list(text), set()
    for _, neg_length, neg_start, pseudonym in sorted(valid_matches):
        span = range(-neg_start, -neg_start - neg_length)
        if replaced_positions.isdisjoint(span):
            replaced_positions.update(span)
            segments[span.start : span.stop] = [pseudonym, *[""] * (len(span) - 1)]
    return "".join(segments)
