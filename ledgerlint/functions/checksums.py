"""Column expressions for national tax ID check digits.

Each function takes a Column holding only ASCII digits of the right length
(or NULL) and returns a boolean Column. All arithmetic is unrolled into plain
JVM expressions, so a whole party table is checked inside one generated
projection without any Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def digit(core: Column, pos: int) -> Column:
    """The digit at 1-based ``pos`` as an int."""
    return F.substring(core, pos, 1).cast("int")


def weighted_sum(core: Column, weights: Sequence[int]) -> Column:
    total = None
    for pos, w in enumerate(weights, start=1):
        term = digit(core, pos) * F.lit(w)
        total = term if total is None else total + term
    return total


# Polish NIP weights for digits 1-9; the tenth digit is the check digit.
PL_WEIGHTS = (6, 5, 7, 2, 3, 4, 5, 6, 7)
# UK VAT weights for the nine digits of the core.
GB_WEIGHTS = (8, 7, 6, 5, 4, 3, 2, 10, 1)
# Danish CVR weights.
DK_WEIGHTS = (2, 7, 6, 5, 4, 3, 2, 1)
# Finnish Y-tunnus weights for digits 1-7.
FI_WEIGHTS = (7, 9, 10, 5, 8, 4, 2)
# Dutch 11-proef weights; the last digit counts negatively.
NL_WEIGHTS = (9, 8, 7, 6, 5, 4, 3, 2, -1)
# Doubled digit with its digit sum (0->0, 1->2, ..., 5->1, ..., 9->9).
LUHN_DOUBLE = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def pl_nip_ok(core: Column) -> Column:
    """Weighted sum mod 11 equals the tenth digit (remainder 10 never does)."""
    return F.pmod(weighted_sum(core, PL_WEIGHTS), F.lit(11)) == digit(core, 10)


def gb_vat_ok(core: Column) -> Column:
    """Weighted sum, or sum + 55, divisible by 97."""
    s = weighted_sum(core, GB_WEIGHTS)
    return (F.pmod(s, F.lit(97)) == 0) | (F.pmod(s + F.lit(55), F.lit(97)) == 0)


def de_ust_ok(core: Column) -> Column:
    """ISO 7064 MOD 11,10 over digits 1-8 against digit 9.

    Each step is s = (d + p) mod 10 read as 10 when 0, p = 2s mod 11; written
    as ((d + p + 9) mod 10) + 1 so the unrolled expression stays linear.
    """
    p: Column = F.lit(10)
    for pos in range(1, 9):
        s = F.pmod(digit(core, pos) + p + F.lit(9), F.lit(10)) + F.lit(1)
        p = F.pmod(F.lit(2) * s, F.lit(11))
    return F.pmod(F.lit(11) - p, F.lit(10)) == digit(core, 9)


def sk_vat_ok(core: Column) -> Column:
    """The ten-digit number is divisible by 11."""
    return F.pmod(core.cast("long"), F.lit(11)) == 0


def _luhn_doubled(d: Column) -> Column:
    return F.when(d < 5, d * 2).otherwise(d * 2 - 9)


def it_iva_ok(core: Column) -> Column:
    """Odd digits plus doubled even digits of 1-10, mod 10, equals digit 11.

    This is the check the ERP report applies. It omits the Luhn complement,
    so it agrees with the official rule only when the sum ends in 0 or 5;
    it is kept as is so results match the existing report.
    """
    odd = digit(core, 1) + digit(core, 3) + digit(core, 5) + digit(core, 7) + digit(core, 9)
    even = None
    for pos in (2, 4, 6, 8, 10):
        term = _luhn_doubled(digit(core, pos))
        even = term if even is None else even + term
    return F.pmod(odd + even, F.lit(10)) == digit(core, 11)


def dk_cvr_ok(core: Column) -> Column:
    return F.pmod(weighted_sum(core, DK_WEIGHTS), F.lit(11)) == 0


def fi_ytunnus_ok(core: Column) -> Column:
    """r = weighted sum mod 11: 0 needs check 0, 1 always fails, else 11 - r."""
    r = F.pmod(weighted_sum(core, FI_WEIGHTS), F.lit(11))
    check = digit(core, 8)
    return (F.when(r == 0, check == 0)
            .when(r == 1, F.lit(False))
            .otherwise(F.lit(11) - r == check))


def se_luhn_ok(core: Column) -> Column:
    """Luhn over the ten digits: digits 1, 3, 5, 7, 9 doubled."""
    total = None
    for pos in range(1, 11):
        d = digit(core, pos)
        term = _luhn_doubled(d) if pos % 2 == 1 else d
        total = term if total is None else total + term
    return F.pmod(total, F.lit(10)) == 0


def fr_tva_ok(core: Column) -> Column:
    """Key d1d2 = (12 + 3 * (SIREN mod 97)) mod 97 over the 11-digit core."""
    key = F.substring(core, 1, 2).cast("int")
    siren = F.substring(core, 3, 9).cast("long")
    return key == F.pmod(F.lit(12) + F.lit(3) * F.pmod(siren, F.lit(97)), F.lit(97))


def nl_btw_ok(core: Column) -> Column:
    return F.pmod(weighted_sum(core, NL_WEIGHTS), F.lit(11)) == 0


def be_btw_ok(core: Column) -> Column:
    """Check d9d10 = 97 - (x mod 97), mod 97, for x = d1..d8 or x = d1..d9.

    The second base overlaps the check digits; the ERP report accepts
    either, and never accepts check digits 97.
    """
    check = F.substring(core, 9, 2).cast("int")
    b8 = F.substring(core, 1, 8).cast("long")
    b9 = F.substring(core, 1, 9).cast("long")
    return ((check == F.pmod(F.lit(97) - F.pmod(b8, F.lit(97)), F.lit(97))) |
            (check == F.pmod(F.lit(97) - F.pmod(b9, F.lit(97)), F.lit(97))))


def pl_nip_ok_text(nip: Column) -> Column:
    """True when ``nip`` is exactly 10 ASCII digits passing the NIP checksum."""
    return F.coalesce(nip.rlike(r"^[0-9]{10}\z") & pl_nip_ok(
        F.when(nip.rlike(r"^[0-9]{10}\z"), nip)), F.lit(False))
