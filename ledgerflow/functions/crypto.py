"""AES card-number codec as native column expressions.

The scheme of the card files: the AES key is the UTF-8 bytes of the first 32
characters of the key text (so 16-, 24- and 32-character ASCII keys give AES-128,
-192 and -256), the IV is the last 16 characters of that cut key, the mode is CBC
with PKCS5 padding, and the ciphertext is written as URL-safe Base64 without ``=``
padding or line breaks.  No IV is stored with the ciphertext, so equal plaintexts
encrypt equally; the scheme is kept for compatibility with existing card files.

Keys are passed as literals and so appear in query plans: do not log plans of jobs
that use real keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AES_KEY_BYTES = (16, 24, 32)
_IV_BYTES = 16


def key_and_iv(key: str) -> tuple[bytes, bytes]:
    """AES key bytes and IV bytes of a key text; ``ValueError`` when unusable."""
    cut = key[:32]
    key_bytes = cut.encode("utf-8")
    iv = cut[-16:].encode("utf-8")
    if len(key_bytes) not in _AES_KEY_BYTES or len(iv) != _IV_BYTES:
        raise ValueError(
            f"an AES key needs 16, 24 or 32 bytes and a 16-byte IV; got {len(key_bytes)} and {len(iv)}")
    return key_bytes, iv


def encrypt_to_base64url(plain: Column, key: str) -> Column:
    """Encrypt text; a key that cannot be used raises before the job runs."""
    key_bytes, iv = key_and_iv(key)
    sealed = F.aes_encrypt(plain, F.lit(key_bytes), F.lit("CBC"), F.lit("PKCS"), F.lit(iv))
    # Spark puts the IV in front of the ciphertext; the card format does not store it.
    body = F.substring(sealed, _IV_BYTES + 1, 2_147_483_647)
    # Standard to URL-safe alphabet, dropping padding and the line breaks of long output.
    return F.translate(F.base64(body), "+/=\r\n", "-_")


def base64url_bytes(text: Column) -> Column:
    """Lenient Base64 reading: either alphabet, stops at ``=``, skips stray characters.

    A final lone character, which cannot carry a whole byte, is ignored.
    """
    standard = F.translate(text, "-_", "+/")
    cleaned = F.regexp_replace(standard, r"(?s)=.*|[^A-Za-z0-9+/]", "")
    usable = (F.when(F.length(cleaned) % 4 == 1, cleaned.substr(F.lit(1), F.length(cleaned) - 1))
              .otherwise(cleaned))
    return F.try_to_binary(usable, F.lit("base64"))


def try_decrypt_from_base64url(masked: Column, key: str) -> Column:
    """Decrypted text, or null when the text cannot be decrypted under ``key``.

    Failures are null or empty input, bytes that are not a positive multiple of 16,
    bad padding and an unusable key.  CBC carries no integrity check, so a wrong key
    can still pass the padding check and give garbage text.  Invalid UTF-8 in the
    plaintext becomes U+FFFD.
    """
    try:
        key_bytes, iv = key_and_iv(key)
    except ValueError:
        return F.lit(None).cast("string")
    body = base64url_bytes(masked)
    # CBC ciphertext is a positive number of 16-byte blocks; Spark would read an empty
    # body after the IV as an empty plaintext.
    whole_blocks = (F.length(body) > 0) & (F.length(body) % 16 == 0)
    sealed = F.concat(F.lit(iv), body)
    plain = F.try_aes_decrypt(sealed, F.lit(key_bytes), F.lit("CBC"), F.lit("PKCS"))
    return F.when(whole_blocks, F.make_valid_utf8(plain.cast("string")))
