"""Text helpers for names, links, domains and titles."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """First name, one blank, last name; a NULL part is empty text, nothing trimmed.

    Never NULL: (Ann, NULL) gives ``'Ann '`` and (NULL, NULL) gives ``' '``.
    """
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "),
                    F.coalesce(_col(last), F.lit("")))


def record_url(base: str, portal: str, object_type: str, record_id) -> Column:
    """Link to a CRM record: ``<base>/<portal>/record/<type>/<id>``; NULL without an id."""
    return F.concat(F.lit(f"{base.rstrip('/')}/{portal}/record/{object_type}/"),
                    _col(record_id).cast("string"))


def email_domain(email) -> Column:
    """Text after the last ``@`` of an e-mail, trimmed and lower-cased; NULL if empty."""
    e = _col(email)
    dom = F.lower(F.trim(F.substring_index(e, "@", -1)))
    return F.when(e.contains("@") & (dom != F.lit("")), dom)


def company_domain(domain) -> Column:
    """A company web domain trimmed, lower-cased and without one leading ``www.``."""
    d = F.lower(F.trim(_col(domain)))
    d = F.regexp_replace(d, r"^www\.", "")
    return F.when(d != F.lit(""), d)


def title_form(title) -> Column:
    """A title lower-cased and trimmed, with inner white-space runs made one blank."""
    return F.trim(F.regexp_replace(F.lower(_col(title)), r"\s+", " "))


# Latin letters with marks, and the same letters without them.
_MARKED = {letter: plain for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
           if (plain := unicodedata.normalize("NFD", letter)[0]) != letter}


def name_words(name) -> Column:
    """Distinct runs of letters and digits in a name, lower-cased and without accents."""
    plain = F.regexp_replace(F.translate(F.lower(_col(name)), "".join(_MARKED), "".join(_MARKED.values())), r"\p{Mn}+", "")
    return F.array_distinct(F.array_remove(F.split(plain, r"[^\p{L}\p{N}]+"), ""))
