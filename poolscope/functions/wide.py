"""Exact wide-integer arithmetic as native Spark column expressions.

On-chain amounts are 128-bit integers, prices are up to 192 bits and some
fields are 256 bits wide, while Spark decimals stop at 38 digits and ``conv``
at 64 bits.  Everything here therefore works on 64-bit hex chunks and
base-10^k limbs, using only built-in expressions, so the arithmetic stays in
whole-stage code generation instead of going through Python.

Conventions: ``hex`` arguments are lower-case hex strings without ``0x``;
decimal columns are ``decimal(38,0)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,0)"
Q = 2**64
B32 = 2**32
MAX_DEC = 10**38 - 1
# Split of 10^38 into base-2^64 digits, for the "fits in decimal(38,0)" test.
_TOP_HI, _TOP_LO = divmod(10**38, Q)

LIMB = 10**18


def lit_dec(value: int) -> Column:
    """An exact integer literal typed as a decimal."""
    return F.lit(Decimal(value))


def neg(x: Column) -> Column:
    """Exact negation of a decimal column.

    Unary minus on a 38-digit decimal rounds to 34 significant digits in
    this Spark line; subtracting from zero stays exact."""
    return (lit_dec(0) - x).cast(DEC)


def absd(x: Column) -> Column:
    """Exact absolute value of a decimal column (see :func:`neg`)."""
    return F.when(x < lit_dec(0), neg(x)).otherwise(x).cast(DEC)


def idiv(x: Column, m: int | Column) -> Column:
    """Exact floor of ``x / m`` for ``x >= 0`` and ``m > 0``.

    Spark's decimal ``/`` rounds to six places before ``floor`` could see it,
    and ``div`` on decimals narrows to ``bigint``; subtracting the remainder
    first makes the quotient exact.
    """
    mm = lit_dec(m) if isinstance(m, int) else m
    return ((x - x % mm) / mm).cast(DEC)


def hex_field(hexcol: Column, start: int, length: int) -> Column:
    """Bytes ``[start, start + length)`` of a hex payload, as hex."""
    return F.substring(hexcol, 2 * start + 1, 2 * length)


def right_bytes(hexcol: Column, nbytes: int) -> Column:
    """Left-pad a hex payload with zero bytes to ``nbytes`` and keep the
    rightmost ``nbytes`` bytes (short payloads lost leading zero bytes; extra
    leading bytes are ignored)."""
    return _right_pad(hexcol, 2 * nbytes)


def _right_pad(hexcol: Column, n: int) -> Column:
    padded = F.when(F.length(hexcol) >= n, hexcol).otherwise(F.lpad(hexcol, n, "0"))
    return F.substring(padded, -n, n)


def u64(hex16: Column) -> Column:
    """Unsigned 64-bit hex to ``decimal(20,0)``."""
    return F.conv(hex16, 16, 10).cast("decimal(20,0)")


def i64(hex16: Column) -> Column:
    """Two's-complement 64-bit hex to ``bigint``."""
    return F.conv(hex16, 16, -10).cast("bigint")


def u32(hex8: Column) -> Column:
    return F.conv(hex8, 16, 10).cast("bigint")


def i32(hex8: Column) -> Column:
    """Two's-complement 32-bit hex to ``int``."""
    v = F.conv(hex8, 16, 10).cast("bigint")
    return F.when(v >= F.lit(2**31), v - F.lit(2**32)).otherwise(v).cast("int")


def sign_extend(hexcol: Column, from_digits: int, to_digits: int) -> Column:
    """Sign-extend a two's-complement hex string of ``from_digits`` digits."""
    neg = F.substring(hexcol, 1, 1).isin(*"89abcdef")
    pad = to_digits - from_digits
    return F.when(neg, F.concat(F.lit("f" * pad), hexcol)).otherwise(F.concat(F.lit("0" * pad), hexcol))


def u128_fits(hex32: Column) -> Column:
    """True when an unsigned 128-bit hex value is below 10^38."""
    hi, lo = u64(F.substring(hex32, 1, 16)), u64(F.substring(hex32, 17, 16))
    return (hi < lit_dec(_TOP_HI)) | ((hi == lit_dec(_TOP_HI)) & (lo < lit_dec(_TOP_LO)))


def u128(hex32: Column) -> Column:
    """Unsigned 128-bit hex to ``decimal(38,0)``; null when it does not fit
    (callers test :func:`u128_fits` first and reject such rows)."""
    hi = u64(F.substring(hex32, 1, 16)).cast(DEC)
    lo = u64(F.substring(hex32, 17, 16)).cast(DEC)
    return F.when(u128_fits(hex32), (hi * lit_dec(Q) + lo).cast(DEC))


def _i128_parts(hex32: Column):
    h = F.conv(F.substring(hex32, 1, 16), 16, -10).cast("decimal(20,0)")
    lo = u64(F.substring(hex32, 17, 16))
    return h, lo


def i128_fits(hex32: Column) -> Column:
    """True when a signed 128-bit hex value has at most 38 digits."""
    h, lo = _i128_parts(hex32)
    g = lit_dec(0) - h - lit_dec(1)
    r = lit_dec(Q) - lo
    pos_ok = (h < lit_dec(_TOP_HI)) | ((h == lit_dec(_TOP_HI)) & (lo < lit_dec(_TOP_LO)))
    neg_ok = (g < lit_dec(_TOP_HI)) | ((g == lit_dec(_TOP_HI)) & (r < lit_dec(_TOP_LO)))
    return F.when(h >= lit_dec(0), pos_ok).otherwise(neg_ok)


def i128(hex32: Column) -> Column:
    """Signed 128-bit hex to ``decimal(38,0)``, null when it does not fit."""
    h, lo = _i128_parts(hex32)
    hd, lod = h.cast(DEC), lo.cast(DEC)
    pos = hd * lit_dec(Q) + lod
    neg = (hd + lit_dec(1)) * lit_dec(Q) + (lod - lit_dec(Q))
    return F.when(i128_fits(hex32), F.when(h >= lit_dec(0), pos).otherwise(neg).cast(DEC))


# ---------------------------------------------------------------- digit strings

def _pow2_limbs(k: int, nlimbs: int) -> list[int]:
    v, out = 2**k, []
    for _ in range(nlimbs):
        v, r = divmod(v, LIMB)
        out.append(r)
    return out


def _carry_to_digits(limbs: list[Column], base_digits: int) -> Column:
    """Carry limb sums (each below 10^38) in base ``10^base_digits`` and print
    the number.  The carry loop is one ``aggregate`` over the limb array, so
    the expression grows linearly with the number of limbs."""
    m = lit_dec(10**base_digits)
    init = F.struct(lit_dec(0).cast(DEC).alias("c"), F.lit("").alias("s"))

    def step(acc: Column, x: Column) -> Column:
        t = (x + acc["c"]).cast(DEC)
        rem = (t % m).cast(DEC)
        return F.struct(((t - rem) / m).cast(DEC).alias("c"),
                        F.concat(F.lpad(rem.cast("string"), base_digits, "0"), acc["s"]).alias("s"))

    def finish(acc: Column) -> Column:
        return F.regexp_replace(F.concat(acc["c"].cast("string"), acc["s"]), "^0+(?!$)", "")

    return F.aggregate(F.array(*[x.cast(DEC) for x in limbs]), init, step, finish)


def _limbs_to_digits(limbs: list[Column]) -> Column:
    return _carry_to_digits(limbs, 18)


def _linear_carry_digits(limbs: list[Column]) -> Column:
    """Carry base-10^18 limb sums and print the number, in generated code.

    Callers keep every limb sum below 10^29, so each carry fits a ``bigint``
    and Spark's exact integral ``div`` applies; each step references the
    running value once, so the expression grows linearly."""
    m = lit_dec(LIMB)
    carry, parts = None, []
    for limb in limbs:
        t = limb.cast(DEC) if carry is None else (limb + carry).cast(DEC)
        parts.append((t % m).cast(DEC))
        carry = F.call_function("div", t, m).cast(DEC)
    pieces = [carry.cast("string")] + [F.lpad(p.cast("string"), 18, "0") for p in reversed(parts)]
    return F.regexp_replace(F.concat(*pieces), "^0+(?!$)", "")


def digits_of_terms(terms: list[tuple[Column, dict | int]], nlimbs: int, selector: Column | None = None) -> Column:
    """Decimal digits of ``sum(coef * 2^k)``.

    Each coefficient is below 2^32; ``k`` is an int, or a dict from values of
    ``selector`` to exponents when the shift differs per row.  A limb is a sum
    of at most eight products below 4.3e27, so it fits ``decimal(38,0)`` and
    its carry fits a ``bigint``.
    """
    limbs = []
    for j in range(nlimbs):
        acc = None
        for coef, k in terms:
            if isinstance(k, int):
                p = lit_dec(_pow2_limbs(k, nlimbs)[j])
            else:
                p = None
                for sel, kk in k.items():
                    val = lit_dec(_pow2_limbs(kk, nlimbs)[j])
                    p = F.when(selector == F.lit(sel), val) if p is None else p.when(selector == F.lit(sel), val)
            term = coef.cast(DEC) * p
            acc = term if acc is None else acc + term
        limbs.append(acc.cast(DEC))
    return _linear_carry_digits(limbs)


def _u32_chunks(hexcol: Column, nbytes: int) -> list[Column]:
    """32-bit chunks of a big-endian hex value, least significant first."""
    n = (nbytes + 3) // 4
    padded = F.lpad(hexcol, 8 * n, "0")
    return [F.conv(F.substring(padded, 8 * (n - 1 - i) + 1, 8), 16, 10).cast("decimal(20,0)") for i in range(n)]


def hex_to_digits(hexcol: Column, nbytes: int) -> Column:
    """Unsigned big-endian hex of ``nbytes`` bytes (up to 32) as decimal digits."""
    chunks = _u32_chunks(hexcol, nbytes)
    nlimbs = (int(nbytes * 8 * 0.30103) // 18) + 2
    return digits_of_terms([(c, 32 * i) for i, c in enumerate(chunks)], nlimbs)


def compact_sqrt_ratio(hex24: Column) -> Column:
    """Expand a 96-bit compact sqrt ratio: with ``e`` its top 2 bits and ``m``
    its low 94 bits, the ratio is ``m * 2^(2 + 32 e)``, as decimal digits."""
    m0, m1, top = _u32_chunks(hex24, 12)
    top_l = top.cast("bigint")
    e = F.shiftright(top_l, 30)
    m2 = (top_l - F.shiftleft(e, 30)).cast("decimal(20,0)")
    shifts = {v: 2 + 32 * v for v in range(4)}
    terms = [(chunk, {v: 32 * i + s for v, s in shifts.items()}) for i, chunk in enumerate((m0, m1, m2))]
    return digits_of_terms(terms, nlimbs=5, selector=e)


def dec_to_digits(x: Column) -> Column:
    return x.cast(DEC).cast("string")


# ------------------------------------------------------------ exact fee maths

def floor_mul_fee_div_q(a: Column, fee: Column) -> Column:
    """Exact ``floor(a * fee / 2^64)`` for a ``decimal(38,0)`` ``a`` of any sign
    and an unsigned 64-bit ``fee``; negative ``a`` floors toward minus infinity."""
    mag = absd(a.cast(DEC))
    fee_d = fee.cast(DEC)
    q, r = idiv(mag, Q), (mag % lit_dec(Q)).cast(DEC)
    r1, r0 = idiv(r, B32), (r % lit_dec(B32)).cast(DEC)
    low_floor = idiv(r1 * fee_d + idiv(r0 * fee_d, B32), B32)
    floor_mag = (q * fee_d + low_floor).cast(DEC)
    # ceil of the magnitude, for negative inputs: add one when inexact
    exact = _is_exact_mul_div(r, fee_d)
    ceil_mag = F.when(exact, floor_mag).otherwise(floor_mag + lit_dec(1))
    return F.when(a >= lit_dec(0), floor_mag).otherwise(neg(ceil_mag)).cast(DEC)


def _is_exact_mul_div(r: Column, fee: Column) -> Column:
    """Whether ``r * fee`` is divisible by 2^64, for ``r, fee < 2^64``."""
    r1, r0 = idiv(r, B32), (r % lit_dec(B32)).cast(DEC)
    lo = r0 * fee
    # r*fee = r1*fee*2^32 + r0*fee; divisible by 2^64 iff the low 64 bits are 0
    low_part = (lo % lit_dec(B32)).cast(DEC)
    mid = (r1 * fee + idiv(lo, B32)) % lit_dec(B32)
    return (low_part == lit_dec(0)) & (mid == lit_dec(0))


def ceil_mul_q_div(a: Column, d: Column) -> Column:
    """Exact ``ceil(a * 2^64 / d)`` for ``a >= 0`` and ``0 < d <= 2^64``."""
    a = a.cast(DEC)
    d = d.cast(DEC)
    n1 = ((a % d) * lit_dec(B32)).cast(DEC)
    n2 = ((n1 % d) * lit_dec(B32)).cast(DEC)
    base = ((a - a % d) / d).cast(DEC) * lit_dec(Q) + ((n1 - n1 % d) / d).cast(DEC) * lit_dec(B32) \
        + ((n2 - n2 % d) / d).cast(DEC)
    return F.when((n2 % d) > lit_dec(0), base + lit_dec(1)).otherwise(base).cast(DEC)


def ceil_signed_mul_q_div(a: Column, d: Column) -> Column:
    """Exact ``ceil(a * 2^64 / d)`` for ``a`` of either sign (toward plus infinity)."""
    a = a.cast(DEC)
    mag = absd(a)
    dd = d.cast(DEC)
    n1 = ((mag % dd) * lit_dec(B32)).cast(DEC)
    n2 = ((n1 % dd) * lit_dec(B32)).cast(DEC)
    floor_mag = (((mag - mag % dd) / dd).cast(DEC) * lit_dec(Q)
                 + ((n1 - n1 % dd) / dd).cast(DEC) * lit_dec(B32)
                 + ((n2 - n2 % dd) / dd).cast(DEC)).cast(DEC)
    inexact = (n2 % dd) > lit_dec(0)
    pos = F.when(inexact, floor_mag + lit_dec(1)).otherwise(floor_mag)
    return F.when(a >= lit_dec(0), pos).otherwise(neg(floor_mag)).cast(DEC)


# ---------------------------------------------------------- wide products

P13 = 10**13


def split13(mag: Column) -> list[Column]:
    """Split a non-negative ``decimal(38,0)`` into three base-10^13 limbs."""
    a0 = (mag % lit_dec(P13)).cast(DEC)
    rest = idiv(mag, P13)
    a1 = (rest % lit_dec(P13)).cast(DEC)
    a2 = idiv(rest, P13)
    return [a0, a1, a2]


def product_coefficients(x: Column, y: Column) -> list[Column]:
    """Base-10^13 coefficients of ``|x * y|`` before carrying.

    With inputs below 10^38 the top limb is below 10^12, so each coefficient
    is below 3 * 10^26 and sums over very many rows still fit ``decimal(38,0)``."""
    a, b = split13(absd(x.cast(DEC))), split13(absd(y.cast(DEC)))
    coeffs = []
    for k in range(5):
        acc = None
        for i in range(3):
            j = k - i
            if 0 <= j < 3:
                t = (a[i] * b[j]).cast(DEC)
                acc = t if acc is None else (acc + t).cast(DEC)
        coeffs.append(acc)
    return coeffs


def coefficients_to_digits(coeffs: list[Column]) -> Column:
    """Carry summed base-10^13 coefficients and print the integer."""
    return _carry_to_digits(coeffs, 13)


def signed_coefficients_to_digits(coeffs: list[Column]) -> Column:
    """Carry three summed base-10^13 coefficients of either sign and print the
    integer, with a leading minus if it is negative."""
    def floored(x: Column) -> Column:
        return F.when(x >= lit_dec(0), idiv(x, P13)).otherwise(neg(idiv(neg(x) + lit_dec(P13 - 1), P13))).cast(DEC)

    def carried(c: list[Column]) -> tuple[Column, Column, Column]:
        middle = (c[1] + floored(c[0])).cast(DEC)
        return ((c[0] - floored(c[0]) * lit_dec(P13)).cast(DEC), (middle - floored(middle) * lit_dec(P13)).cast(DEC),
                (c[2] + floored(middle)).cast(DEC))

    def printed(c: list[Column]) -> Column:
        low, middle, top = carried(c)
        digits = F.concat(top.cast("string"), *(F.lpad(x.cast("string"), 13, "0") for x in (middle, low)))
        return F.regexp_replace(digits, "^0+(?=[0-9])", "")

    return F.when(carried(coeffs)[2] < lit_dec(0), F.concat(F.lit("-"), printed([neg(c) for c in coeffs]))).otherwise(printed(coeffs))
