"""Format-preserving pseudonymization of PII, using a keyed Feistel network built from column expressions.

Values are detected by regex and then validated by check digits, numeric ranges or the calendar. The identifying
part is encoded as mixed-radix digits, permuted under the key, and written back in the same layout with recomputed
check digits (Bellare et al., "Format-Preserving Encryption", 2009). Equal values therefore get equal pseudonyms
across documents and layouts, and distinct values of a format get distinct ones. No mapping table is stored or
joined: the corpus is read once and never shuffled.

Anyone with the key can reverse the permutation. It appears in query plans, so restrict access to those and to
the event logs.
"""

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    decode,
    element_at,
    elt,
    expr,
    find_in_set,
    flatten,
    floor,
    format_string,
    get,
    ifnull,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    try_make_timestamp_ntz,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tuneloom.llm.expressions import interleave, let, total

FEISTEL_ROUNDS = 10
# Cycle walking terminates with probability greater than 1/3 at each step.
MAX_CYCLE_WALK_STEPS = 100

MONTHS = "January February March April May June July August September October November December".split()
MIN_DATE = "1900-01-01"
# The product is the number of days from 1900 to 2099.
DAY_RADICES = (17, 4297)
# Country calling codes have three digits, except for the one- and two-digit codes listed here.
COUNTRY_CODE = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
# Country calling codes by maximum national number length. Numbers may be up to two digits shorter.
NATIONAL_DIGITS = {
    8: "45 47 65 852",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66 351 353 380 420 421 966 971 972",
    10: "7 20 30 44 52 57 63 64 81 82 84 90 91 92 98 234",
    11: "54 55 86",
}
# Code point ranges of lowercase or caseless letters: accented Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic,
# Devanagari, Thai, Hiragana, Katakana, Han and Hangul.
ALPHABETS = [
    *(
        range(0xE0, 0xF7),
        range(0xF8, 0xFF),
        range(0x101, 0x130, 2),
        range(0x13A, 0x149, 2),
        range(0x14B, 0x178, 2),
    ),
    *(
        range(0x17A, 0x17F, 2),
        range(0x3B1, 0x3C2),
        range(0x3C3, 0x3CA),
        range(0x430, 0x450),
        range(0x450, 0x460),
    ),
    *(
        range(0x561, 0x587),
        range(0x5D0, 0x5EB),
        range(0x621, 0x63B),
        range(0x641, 0x64B),
        range(0x905, 0x93A),
    ),
    *(
        range(0xE01, 0xE2F),
        range(0x3041, 0x3097),
        range(0x30A1, 0x30FB),
        range(0x4E00, 0x9FA6),
        range(0xAC00, 0xD7A4),
    ),
]
# Country codes by IBAN length, excluding spaces.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


class Cipher:
    """A keyed permutation of digit sequences. Each ``tweak`` selects an independent permutation."""

    def __init__(self, key: str) -> None:
        if not key:
            raise ValueError("Pseudonyms need a key that is not empty.")
        self._key = hashlib.sha256(key.encode()).hexdigest()

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Apply the Feistel network to mixed-radix digits.

        Rounds alternate between odd and even positions, adding a keyed hash of the other half modulo each radix.
        """

        def apply_round(state: Column, round_num: Column) -> Column:
            def add_round_hash(round_hash: Column) -> Column:
                def shift_digit(digit: Column, index: Column) -> Column:
                    offset = shiftrightunsigned(xxhash64(round_hash, index), 2)
                    return when(
                        index % 2 == round_num % 2, (digit + offset) % radices[index]
                    ).otherwise(digit)

                return F.transform(state, shift_digit)

            fixed_half = F.filter(
                state, lambda _, index: index % 2 != round_num % 2
            ).cast("array<string>")
            return let(
                sha2(
                    concat_ws(
                        "|", lit(self._key), tweak, size(state), round_num, fixed_half
                    ),
                    256,
                ),
                add_round_hash,
            )

        return aggregate(
            sequence(lit(1), lit(FEISTEL_ROUNDS)),
            digits.cast("array<long>"),
            apply_round,
        )

    def scramble(self, text: Column, tweak: Column) -> Column:
        """Encrypt ASCII letters to letters and digits to digits. The mapping is case-insensitive but preserves case."""

        def base_code_point(char: Column) -> Column:
            return (
                when(char >= "a", ord("a"))
                .when(char >= "A", ord("A"))
                .otherwise(ord("0"))
            )

        def encrypt(chars: Column) -> Column:
            digits = F.transform(
                chars, lambda char: F.ascii(char) - base_code_point(char)
            )
            radices = F.transform(
                chars, lambda char: when(char >= "A", 26).otherwise(10)
            )
            encrypted = let(
                radices,
                lambda bound_radices: self.permute(digits, bound_radices, tweak),
            )
            return array_join(
                zip_with(
                    chars,
                    encrypted,
                    lambda char, digit: F.char(base_code_point(char) + digit),
                ),
                "",
            )

        return let(_extract_alphanumerics(text), encrypt)


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9A-Za-z]"), 0)


def _transform_alphanumerics(
    value: Column, transform: Callable[[Column], Column]
) -> Column:
    """Apply ``transform`` to a value's concatenated letters and digits, leaving other characters in place."""
    transformed = let(array_join(_extract_alphanumerics(value), ""), transform)
    separators = split(value, "[0-9A-Za-z]")
    return let(
        transformed,
        lambda result: when(
            result != "", interleave(separators, _extract_alphanumerics(result))
        ),
    )


def _luhn_check_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return when(product > 9, product - 9).otherwise(product)

    return pmod(
        -total(F.transform(reverse(_extract_alphanumerics(digits)), apply_weight)),
        lit(10),
    ).cast("string")


def _passes_luhn(value: Column) -> Column:
    return value.endswith(_luhn_check_digit(left(value, F.length(value) - 1)))


def _split_card_numbers(groups: Column) -> Column:
    """Split a run of four-digit groups into card numbers, matched left to right, and the text between them."""

    def mark_card_start(window: Column) -> Column:
        is_card_start = window.rlike("^[2-6].{18}$") & _passes_luhn(window)
        return concat_ws("", when(is_card_start, "#"), substring(window, 1, 5))

    windows = regexp_extract_all(groups, lit(r"(?=(\d{4}(?:.\d{4}){0,3}))"), 1)
    marked = array_join(F.transform(windows, mark_card_start), "")
    segments = regexp_extract_all(marked, lit(r"#\d{4}(?:.#?\d{4}){3}|[^#]+"), 0)
    return F.transform(segments, lambda segment: replace(segment, lit("#")))


def _split_security_code(groups: Column) -> Column:
    """Split 4-4-4-4-3 digits into a card and security code if the first 16 pass Luhn; else keep one 19-digit card."""
    card = left(groups, F.length(groups) - 4)
    code = right(groups, lit(4))
    return when(_passes_luhn(card), array(card, code)).otherwise(array(groups))


def _split_cards_with_short_group(groups: Column) -> Column:
    """Split a run of four-digit groups with a trailing three-digit group, which may end a 19-digit card number."""
    last_five = right(groups, lit(23))
    is_long_card = (size(_split_security_code(last_five)) == 1) & _passes_luhn(
        last_five
    )

    def split_with_suffix(suffix: Column) -> Column:
        prefix_len = F.length(groups) - F.length(suffix)
        return concat(
            _split_card_numbers(left(groups, prefix_len - 1)),
            array(substring(groups, prefix_len, 1), suffix),
        )

    return let(
        when(is_long_card, last_five).otherwise(right(groups, lit(3))),
        split_with_suffix,
    )


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card number, preserving the leading network digit and recomputing the Luhn check digit."""

    def encrypt(digits: Column) -> Column:
        network = substring(digits, 1, 1)
        account = substring(digits, 2, F.length(digits) - 2)
        encrypted = concat(
            network, cipher.scramble(account, concat(lit("card"), network))
        )
        return when(
            _passes_luhn(digits),
            let(encrypted, lambda payload: concat(payload, _luhn_check_digit(payload))),
        )

    return _transform_alphanumerics(value, encrypt)


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        return (
            acc * when(char >= "A", 100).otherwise(10) + conv(char, 36, 10).cast("int")
        ) % 97

    remainder = aggregate(
        _extract_alphanumerics(concat(account, country, lit("00"))),
        lit(0),
        update_remainder,
    )
    return format_string("%02d", 98 - remainder)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and case and recomputing the mod-97 check digits."""

    def encrypt(iban: Column) -> Column:
        country = substring(iban, 1, 2)
        account = substr(iban, lit(5))
        is_valid = substring(iban, 3, 2) == _iban_check_digits(country, account)
        encrypted = cipher.scramble(account, concat(lit("iban"), upper(country)))
        return when(
            is_valid,
            let(
                encrypted,
                lambda bban: concat(country, _iban_check_digits(country, bban), bban),
            ),
        )

    return _transform_alphanumerics(value, encrypt)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a phone number, preserving the country code. Numbers without one are treated as North American."""
    code = regexp_extract(
        regexp_replace(value, r"[^+\d]", ""), rf"^\+({COUNTRY_CODE})", 1
    )
    tweak = concat(lit("phone"), when(code == "", "1").otherwise(code))
    return _transform_alphanumerics(
        value,
        lambda digits: concat(
            code, cipher.scramble(substr(digits, F.length(code) + 1), tweak)
        ),
    )


def _case_insensitive_char_class(alphabet: range) -> str:
    first, last = chr(alphabet[0]), chr(alphabet[-1])
    return (
        "".join(chr(code) + chr(code).upper() for code in alphabet)
        if first.islower()
        else f"{first}-{last}"
    )


def _permute_alphabets(value: Column, cipher: Cipher, tweak: Column) -> Column:
    """Encrypt letters within their own ``ALPHABETS`` range. The mapping is case-insensitive but preserves case."""
    letter_pattern = f"[{''.join(map(_case_insensitive_char_class, ALPHABETS))}]"
    ranges_sql = ", ".join(
        f"({alphabet.start}, {alphabet.step}, {len(alphabet)})"
        for alphabet in ALPHABETS
    )
    alphabets = expr(
        f"CAST(array({ranges_sql}) AS ARRAY<STRUCT<start INT, step INT, size INT>>)"
    )

    def lookup_alphabet(letter: Column) -> Column:
        code = F.ascii(lower(letter))
        letter_range = element_at(
            F.filter(alphabets, lambda alphabet: alphabet["start"] <= code), -1
        )
        return letter_range.withField("code", code).withField(
            "is_capital", code != F.ascii(letter)
        )

    def decode_letter(original: Column, digit: Column) -> Column:
        letter = decode(
            unhex(lpad(F.hex(original["start"] + original["step"] * digit), 4, "0")),
            "UTF-16BE",
        )
        return when(original["is_capital"], upper(letter)).otherwise(letter)

    def encrypt(letters: Column) -> Column:
        digits = F.transform(
            letters, lambda letter: (letter["code"] - letter["start"]) / letter["step"]
        )
        encrypted = zip_with(
            letters, cipher.permute(digits, letters["size"], tweak), decode_letter
        )
        return when(
            size(letters) > 0, interleave(split(value, letter_pattern), encrypted)
        ).otherwise(value)

    return let(
        F.transform(regexp_extract_all(value, lit(letter_pattern), 0), lookup_alphabet),
        encrypt,
    )


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an email address, preserving the domain, punctuation and letters outside ASCII and ``ALPHABETS``."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    tweak = concat(lit("email"), lower(domain))
    ascii_encrypted = coalesce(
        _transform_alphanumerics(
            local_part, lambda chars: cipher.scramble(chars, tweak)
        ),
        local_part,
    )
    return concat(
        let(ascii_encrypted, lambda text: _permute_alphabets(text, cipher, tweak)),
        lit("@"),
        domain,
    )


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an SSN within the valid range: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (split(value, "[- ]")[part].cast("int") for part in range(3))

    def format_ssn(encrypted: Column) -> Column:
        parts = (
            encrypted[0] + 1 + (encrypted[0] >= 665).cast("int"),
            encrypted[1] + 1,
            encrypted[2] + 1,
        )
        return replace(
            format_string("%03d-%02d-%04d", *parts), lit("-"), substring(value, 4, 1)
        )

    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid,
        let(cipher.permute(digits, lit([898, 99, 9999]), lit("ssn")), format_ssn),
    )


def _pseudonymize_ipv4(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def lower_bound(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def encrypt(octets: Column) -> Column:
        radices = F.transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        encrypted = cipher.permute(
            F.transform(octets, lambda octet: octet - lower_bound(octet)),
            radices,
            lit("ipv4"),
        )
        new_octets = zip_with(
            octets,
            encrypted,
            lambda octet, digit: (lower_bound(octet) + digit).cast("string"),
        )
        return when(array_max(octets) <= 255, array_join(new_octets, "."))

    return let(split(value, r"\.").cast("array<int>"), encrypt)


def _pseudonymize_ipv6(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv6 address, preserving the first group, leading zeros and all-zero groups.

    Preserving the zeros makes the compressed and expanded forms of an address map to the same address.
    """
    network = substring(value, 1, 4)
    rest = substr(value, lit(5))
    significant_pattern = "[^0:][^:]*"

    def lower_bound(group: Column) -> Column:
        return F.pow(16, F.length(group) - 1).cast("long")

    def encrypt(groups: Column) -> Column:
        digits = F.transform(
            groups, lambda group: conv(group, 16, 10).cast("long") - lower_bound(group)
        )
        radices = F.transform(groups, lambda group: 15 * lower_bound(group))
        encrypted = cipher.permute(digits, radices, concat(lit("ipv6"), lower(network)))
        new_groups = zip_with(
            groups, encrypted, lambda group, digit: F.hex(lower_bound(group) + digit)
        )
        return concat(network, interleave(split(rest, significant_pattern), new_groups))

    def restore_case(address: Column) -> Column:
        return when(value.rlike("[A-F]"), address).otherwise(lower(address))

    is_valid = regexp_count(value, lit("[^:]+|::")) <= 8
    return when(
        is_valid,
        let(
            let(regexp_extract_all(rest, lit(significant_pattern), 0), encrypt),
            restore_case,
        ),
    )


class _DateLayout(NamedTuple):
    pattern: str
    field_order: str
    written: str


_MONTH_NAME = "|".join(MONTHS)
_SHORT_MONTHS = [month[:3] for month in MONTHS]
_SHORT_MONTH_NAME = "|".join(_SHORT_MONTHS)
_DATE_LAYOUTS = [
    _DateLayout(r"(\d{4})-(\d\d)-(\d\d)", "ymd", "yyyy-MM-dd"),
    _DateLayout(r"(\d{4})/(\d\d)/(\d\d)", "ymd", "yyyy/MM/dd"),
    _DateLayout(r"(\d\d)\.(\d\d)\.(\d{4})", "dmy", "dd.MM.yyyy"),
    _DateLayout(r"(\d\d?)\.(\d\d?)\.(\d{4})", "dmy", "d.M.yyyy"),
    _DateLayout(r"(\d\d)/(\d\d)/(\d{4})", "mdy", "MM/dd/yyyy"),
    _DateLayout(r"(\d\d)/(\d\d)/(\d{4})", "dmy", "dd/MM/yyyy"),
    _DateLayout(r"(\d\d?)/(\d\d?)/(\d{4})", "mdy", "M/d/yyyy"),
    _DateLayout(r"(\d\d?)/(\d\d?)/(\d{4})", "dmy", "d/M/yyyy"),
    _DateLayout(r"(\d\d)-(\d\d)-(\d{4})", "mdy", "MM-dd-yyyy"),
    _DateLayout(r"(\d\d)-(\d\d)-(\d{4})", "dmy", "dd-MM-yyyy"),
    _DateLayout(rf"({_MONTH_NAME}) (\d\d?), (\d{{4}})", "mdy", "MMMM d, yyyy"),
    _DateLayout(rf"(\d\d?) ({_MONTH_NAME}) (\d{{4}})", "dmy", "d MMMM yyyy"),
    _DateLayout(rf"({_SHORT_MONTH_NAME}) (\d\d?), (\d{{4}})", "mdy", "MMM d, yyyy"),
    _DateLayout(rf"(\d\d?) ({_SHORT_MONTH_NAME}) (\d{{4}})", "dmy", "d MMM yyyy"),
]


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a date from 1900 to 2099. Ambiguous dates with slashes or dashes are parsed month-first.

    A day of the month that is also a valid month number must map to another such day, and other days must not, or
    two dates could format to the same string. Cycle walking repeats the permutation until this holds.
    """
    min_date, (blocks, block_days) = lit(MIN_DATE).cast("date"), DAY_RADICES
    month_names = lit(",".join(_SHORT_MONTHS))

    def parse_date(index: int, layout: _DateLayout) -> Column:
        year, month, day = (
            regexp_extract(value, layout.pattern, layout.field_order.index(f) + 1)
            for f in "ymd"
        )
        month = coalesce(
            month.try_cast("int"), find_in_set(substring(month, 1, 3), month_names)
        )
        timestamp = try_make_timestamp_ntz(
            year.try_cast("int"), month, day.try_cast("int"), *[lit(0)] * 3
        )
        return struct(
            lit(index).alias("layout"),
            datediff(timestamp.cast("date"), min_date).alias("day"),
        )

    def permute_day(day: Column) -> Column:
        encrypted = cipher.permute(
            array(floor(day / block_days), day % block_days),
            lit([*DAY_RADICES]),
            lit("date"),
        )
        return let(
            encrypted, lambda digits: (digits[0] * block_days + digits[1]).cast("int")
        )

    def is_ambiguous_day(day: Column) -> Column:
        return dayofmonth(date_add(min_date, day)) <= len(MONTHS)

    def encrypt(parsed: Column) -> Column:
        def cycle_walk(day: Column, step: Column) -> Column:
            is_done = (step > 0) & (
                is_ambiguous_day(day) == is_ambiguous_day(parsed["day"])
            )
            return when(is_done, day).otherwise(permute_day(day))

        def format_date(day: Column) -> Column:
            formatted_dates = (
                date_format(date_add(min_date, day), layout.written)
                for layout in _DATE_LAYOUTS
            )
            return elt(parsed["layout"] + 1, *formatted_dates)

        return aggregate(
            sequence(lit(0), lit(MAX_CYCLE_WALK_STEPS)),
            parsed["day"],
            cycle_walk,
            format_date,
        )

    parsed_dates = array(
        *(parse_date(index, layout) for index, layout in enumerate(_DATE_LAYOUTS))
    )
    valid_dates = F.filter(
        parsed_dates, lambda parsed: parsed["day"].between(0, blocks * block_days - 1)
    )
    return get(F.transform(F.slice(valid_dates, 1, 1), encrypt), 0)


class PiiFormat(NamedTuple):
    """The regex for a PII type and its pseudonymization function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


_START = r"(?<![0-9A-Za-z])(?<!\d\.)"
_END = r"(?!\.\d)(?:(?![0-9A-Za-z])|(?=T\d\d:))"
_NORTH_AMERICAN = r"(?:(?:\+1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]|\+1[ .-]?(?:\d{3}[ .-]?){2}|(?:\d{3}[ .-]){2})\d{4}"
# When an IBAN contains spaces, only its country-specific length separates it from a following word or number.
_IBAN_BY_COUNTRY = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
# To avoid matching prose and hashes, a lowercase IBAN must have its country's length and, if spaced, groups of four.
_IBAN = (
    rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z\d]{{15,34}}|{_IBAN_BY_COUNTRY})"
    rf"|(?=[a-z]{{2}}\d\d(?: ?[a-z\d]{{4}}){{2}})(?:{_IBAN_BY_COUNTRY.lower()})"
)
# Global, unique local and link-local addresses. Other address types do not identify a host.
_IPV6 = (
    r"(?i:(?:(?:[23][\da-f]|f[cd])[\da-f]{2}(?!::)|fe80)"
    r"(?:(?::[\da-f]{1,4}){7}|(?::[\da-f]{1,4}){0,5}:(?::[\da-f]{1,4}){1,6})(?!:[\da-f]))"
)
_EMAIL = r"(?<!\p{L})[\p{L}\d][\p{L}\p{M}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
_SSN = r"\d{3}(?:-\d\d-| \d\d )\d{4}"
_IPV4 = r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})"
_DATE = "|".join(dict.fromkeys(layout.pattern for layout in _DATE_LAYOUTS))
_SPACES = r" \xA0\x{202F}"
_UNEVEN_CARD = rf"[2-6]\d{{3}}(?:\d{{9,15}}|[{_SPACES}-]\d{{6}}[{_SPACES}-]\d{{4,5}})"
_FOUR_GROUP_CARD = rf"[2-6]\d{{3}}(?:(?:[{_SPACES}]\d{{4}}){{3}}|(?:-\d{{4}}){{3}})"
# Negative lookahead that stops a variable-length match where another PII value begins.
_NOT_OTHER_PII = rf"(?!(?:{'|'.join([_EMAIL, _UNEVEN_CARD, _SSN, _IPV4, _IPV6, _NORTH_AMERICAN, _DATE])}){_END})"
# A 19-digit card number ends in a three-digit group.
_SHORT_GROUP = rf"[{_SPACES}-]{_NOT_OTHER_PII}\d{{3}}(?![-.@_%+]?[\p{{L}}\d])"
# A run of more groups than one card number has, e.g. a card next to a year or another card.
_DIGIT_GROUPS = rf"\d{{4}}(?:(?:[{_SPACES}]\d{{4}}){{3,}}[{_SPACES}]{_NOT_OTHER_PII}\d{{4}}(?![/-]\d)|(?:-\d{{4}}){{4,}})"
_DIALLED = r"(?:[ .-]?\(?\d\)?)"
_MAYBE_DIALLED = rf"(?:(?:[.-]| {_NOT_OTHER_PII}(?!{_FOUR_GROUP_CARD}))?\(?\d\)?)"
_INTERNATIONAL = "|".join(
    rf"(?:{codes.replace(' ', '|')})(?: ?\(0\))?{_DIALLED}{{{digits - 2}}}{_MAYBE_DIALLED}{{0,2}}"
    for digits, codes in NATIONAL_DIGITS.items()
)
_PHONE = rf"{_NORTH_AMERICAN}|\+(?:{_INTERNATIONAL}|[1-9]{_DIALLED}{{7}}{_MAYBE_DIALLED}{{0,7}})(?<=\d)"

PII_FORMATS = {
    "email": PiiFormat(_EMAIL, _pseudonymize_email),
    "iban": PiiFormat(_IBAN, _pseudonymize_iban),
    "card": PiiFormat(
        rf"{_UNEVEN_CARD}|{_FOUR_GROUP_CARD}(?:{_SHORT_GROUP})?", _pseudonymize_card
    ),
    "ssn": PiiFormat(_SSN, _pseudonymize_ssn),
    "ipv4": PiiFormat(_IPV4, _pseudonymize_ipv4),
    "ipv6": PiiFormat(_IPV6, _pseudonymize_ipv6),
    "phone": PiiFormat(_PHONE, _pseudonymize_phone),
    "date": PiiFormat(_DATE, _pseudonymize_date),
}


def pseudonymize_text(
    text: Column, key: str, kinds: Sequence[str] = tuple(PII_FORMATS)
) -> Column:
    """Return a struct of the full ``text`` with valid PII replaced, and its ``pseudonyms`` (``kind``, ``value``).

    All other text is unchanged, including matches that fail validation. Null text stays null and has no
    pseudonyms. As with any random permutation, about one value per format maps to itself. If two valid values
    overlap, the leftmost is replaced. A phone number consumes trailing digits up to its country's maximum length
    (15 in total for unlisted countries), unless they start another value. For 19 grouped digits, the first 16
    are treated as the card number whenever they form a valid one.
    """
    if not kinds or not set(kinds) <= set(PII_FORMATS):
        raise ValueError(f"Choose kinds among {list(PII_FORMATS)}, got {list(kinds)}.")
    cipher = Cipher(key)
    formats = {
        kind: pii_format for kind, pii_format in PII_FORMATS.items() if kind in kinds
    }
    digit_group_patterns = [f"{_DIGIT_GROUPS}(?:{_SHORT_GROUP})?"] * ("card" in formats)
    patterns = digit_group_patterns + [
        pii_format.pattern for pii_format in formats.values()
    ]
    pii_pattern = f"{_START}(?:{'|'.join(patterns)}){_END}"

    def split_match(match: Column) -> Column:
        return (
            when(match.rlike(f"^{_DIGIT_GROUPS}$"), _split_card_numbers(match))
            .when(
                match.rlike(f"^{_DIGIT_GROUPS}{_SHORT_GROUP}$"),
                _split_cards_with_short_group(match),
            )
            .when(
                match.rlike(f"^{_FOUR_GROUP_CARD}{_SHORT_GROUP}$"),
                _split_security_code(match),
            )
            .otherwise(array(match))
        )

    def pseudonymize_value(value: Column) -> Column:
        def try_format(kind: str, pii_format: PiiFormat) -> Column:
            fields = lit(kind).alias("kind"), pii_format.pseudonym(value, cipher).alias(
                "value"
            )
            return when(value.rlike(f"^(?:{pii_format.pattern})$"), struct(*fields))

        return struct(
            value.alias("found"),
            coalesce(*map(try_format, formats, formats.values())).alias("pseudonym"),
        )

    def build_replacement(segments: Column) -> Column:
        return array_join(
            zip_with(segments["pseudonym"]["value"], segments["found"], ifnull), ""
        )

    def replace_matches(matches: Column) -> Column:
        replacements = F.transform(matches, build_replacement)
        new_text = when(
            size(matches) > 0, interleave(split(text, pii_pattern), replacements)
        ).otherwise(text)
        pseudonyms = F.filter(
            flatten(matches)["pseudonym"],
            lambda pseudonym: pseudonym["value"].isNotNull(),
        )
        return struct(new_text.alias("text"), pseudonyms.alias("pseudonyms"))

    candidates = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pii_pattern), 0)
    ).otherwise(array())
    return let(
        F.transform(
            candidates,
            lambda match: F.transform(split_match(match), pseudonymize_value),
        ),
        replace_matches,
    )


def pseudonymize(
    documents: DataFrame,
    key: str,
    *,
    kinds: Sequence[str] = tuple(PII_FORMATS),
    text_column: str = "text",
) -> DataFrame:
    """Pseudonymize the text column, keeping all rows (including duplicates) and leaving other columns unchanged."""
    return documents.withColumn(
        text_column, pseudonymize_text(col(text_column), key, kinds)["text"]
    )
