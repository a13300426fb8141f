"""Title search agrees with a brute-force LIKE matcher on generated terms and titles."""

from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from circulo.functions.text import with_title_match

TITLES = ["", "a", "ab", "abc", "cab", "Abba", "b c", "cc", "a%b", "x_y", "bAcA", "aaa", "c-a", "b^c"]


def _tokens(term: str):
    out, i = [], 0
    while i < len(term):
        ch = term[i]
        if ch == "%":
            out.append(("any",))
        elif ch == "_":
            out.append(("one",))
        elif ch == "[" and term.find("]", i + 2) > i + 1 and "]" not in term[i + 1:i + 2]:
            j = term.find("]", i + 2)
            body = term[i + 1:j]
            neg = body.startswith("^") and len(body) > 1
            body = body[1:] if neg else body
            chars, k = set(), 0
            while k < len(body):
                if k + 2 < len(body) and body[k + 1] == "-":
                    chars |= {chr(c) for c in range(ord(body[k]), ord(body[k + 2]) + 1)}
                    k += 3
                else:
                    chars.add(body[k])
                    k += 1
            out.append(("set", frozenset(chars), neg))
            i = j
        else:
            out.append(("lit", ch))
        i += 1
    return tuple(out)


def brute_contains(title: str, term: str) -> bool:
    toks = (("any",),) + _tokens(term.lower()) + (("any",),)
    s = title.lower()

    @lru_cache(maxsize=None)
    def match(i: int, t: int) -> bool:
        if t == len(toks):
            return i == len(s)
        tok = toks[t]
        if tok[0] == "any":
            return any(match(k, t + 1) for k in range(i, len(s) + 1))
        if i == len(s):
            return False
        if tok[0] == "one":
            return match(i + 1, t + 1)
        if tok[0] == "lit":
            return s[i] == tok[1] and match(i + 1, t + 1)
        inside = s[i] in tok[1]
        return (inside != tok[2]) and match(i + 1, t + 1)

    return match(0, 0)


piece = st.sampled_from(["a", "b", "c", "%", "_", "[ab]", "[a-c]", "[^b]", "[^a-b]", "[c-a]", "[^c-a]",
                         "[c-ab]", " ", "-", "^"])


@settings(max_examples=40, deadline=None)
@given(st.lists(piece, min_size=0, max_size=4).map("".join))
def test_search_matches_brute_force(spark, term):
    df = spark.createDataFrame([(t,) for t in TITLES], "t string")
    got = {r.t for r in with_title_match(df, "t", term, "m").where("m").collect()}
    assert got == {t for t in TITLES if brute_contains(t, term)}, term


@settings(max_examples=15, deadline=None)
@given(st.lists(piece, min_size=1, max_size=3).map("".join))
def test_sql_table_function_agrees(spark, small_dir, term):
    from circulo.functions.text import sql_string_literal
    from circulo.operators.reports import title_search
    from circulo.plans.sql import register_library
    db = register_library(spark, small_dir)
    via_sql = spark.sql(f"SELECT * FROM title_search({sql_string_literal(term)})")
    assert sorted(via_sql.collect()) == sorted(title_search(db.catalogue, term).collect()), term
