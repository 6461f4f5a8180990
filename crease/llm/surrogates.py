"""Replace personal data in texts by keyed surrogates of the same type.

E-mail addresses, IP addresses, payment cards, phone numbers and names after a form of address are
detected. A card must have a valid check digit and an even grouping, and a phone number without country or
area code in the usual marks needs a word such as "call" before it, so other numbers stay. Each is replaced by a surrogate drawn from a secret key: equal entities get equal surrogates in
every document and notation, and different ones different surrogates. Digits stay digits, letters keep
their case and script, separators stay in place, card numbers keep a valid check digit, and given names
keep the gender that the form of address tells, if it tells one.

Family names are drawn by themselves, so a person keeps one family name with and without the given name.
Other mentions of a name found in a document, in full or by one of its parts, are replaced there too, but a
part that is also an ordinary word (``ALSO_WORDS``) only where the full name stands.

Two entities may draw one surrogate, or one may draw a real entity. All distinct entities are compared
for that, and those that clash draw again until none does.

Defined results: a NULL text stays NULL and has no entities; texts without entities stay as they are;
repeated rows get equal texts; an empty table gives an empty result; other columns are kept, but
``_redraws`` is taken, and an input column named ``n_entities`` is replaced.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import work_dir

#: Up to this many redrawn entities (some 10 MB) travel with the tasks; beyond, they are joined by document.
CARRIED_REDRAWS = 100_000

#: Forms of address, by the gender they tell, in Latin and Cyrillic script.
TITLES = {
    "f": ("Mrs.", "Mrs", "Ms.", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra.", "г-жа", "госпожа"),
    "m": ("Mr.", "Mr", "Herr", "Monsieur", "Señor", "Sr.", "г-н", "господин"),
    "n": ("Dr.", "Dr", "Doctor", "Docteur", "Prof.", "Prof", "Professor", "Mx.", "Mx", "д-р", "доктор", "профессор"),
}
GIVEN_NAMES = {
    ("f", "latin"): "Anna Clara Elena Ida Julia Laura Maria Nina Olivia Paula Rosa Sara Tessa Vera".split(),
    ("m", "latin"): "Adam Bruno David Emil Felix Hugo Jonas Leon Marco Noah Oscar Paul Simon Victor".split(),
    ("n", "latin"): "Alex Charlie Chris Jamie Kim Morgan Robin Sam Sascha Toni".split(),
    ("f", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия".split(),
    ("m", "cyrillic"): "Антон Борис Виктор Иван Максим Олег Павел Роман Сергей Юрий".split(),
    ("n", "cyrillic"): "Валя Женя Саша Слава Шура".split(),
}
#: Names that are ordinary words at the start of a sentence or as months, in lower case.
ALSO_WORDS = set(
    "april art august baker bill black bush cook dawn drew faith field frank gene grace grant gray green grey hill hope "
    "hunter jack joy june king lane long mark may miles mills more mason noble page park pat penny price rich rob rock rose "
    "rush sky smart stone strong sue summer sunny swift wade will white wise wood young".split()
)
#: Words that announce a phone number, in English, French, German and Spanish.
PHONE_WORDS = re.compile(
    r"\b(call|cell|contact|dial|fax|mobile|phone|tel|telephone|text|appelez|portable|tél|téléphone"
    r"|anruf|anrufen|handy|rufen|telefon|llame|llamar|móvil|teléfono)\b",
    re.I,
)
_TITLE_GENDER = {t: g for g, titles in TITLES.items() for t in titles}
_CAPITAL = r"[^\W\d_a-zа-я]"
_NAME = rf"(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)*"
_TITLE = "|".join(map(re.escape, sorted(_TITLE_GENDER, key=len, reverse=True)))
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w))"
    r"|(?P<card>(?<![\w-])(?:[2-6]\d{12,18}|[2-6]\d{3}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}"
    r"|3\d{3}(?P<wide_gap>[ -])\d{6}(?P=wide_gap)\d{5})(?![\w-]))"
    r"|(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?\d{7,12}"
    r"|(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?[1-9]|0[1-9])(?:[ .-]?\d{2}){4}"
    r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4})(?!\w))"
    rf"|(?P<name>\b(?P<titles>(?:(?:{_TITLE})[ ])+)"
    rf"(?:(?P<given>(?:{_NAME}|{_CAPITAL}\.)(?:[ ]?{_CAPITAL}\.){{0,2}})[ ])?(?P<family>{_NAME}))"
)
_PLAIN_NAME = re.compile(rf"\b{_NAME}")
#: France's code, which stands for the leading 0 of a number.
_FRANCE = re.compile(r"\+33\D*0?(?=(?:\D*\d){9}$)")
_ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщыэюя", "αβγδεζηθικλμνξοπρστυφχψω"]
_ALPHABETS += [a.upper() for a in _ALPHABETS]
_LETTERS = {c: a for a in _ALPHABETS for c in a}


#: Three groups with one kind of mark between them need no word before them.
_MARKED_PHONE = re.compile(r"\d{3}([.-])\d{3}\1\d{4}")


class Piece(NamedTuple):
    """A part of a text to replace. Pieces with the same entity get the same surrogate."""

    start: int
    end: int
    kind: str
    text: str
    entity: str


def canonical(kind: str, text: str) -> str:
    """One text for all notations of an entity, led by its kind."""
    if kind == "phone":
        return f"phone:{re.sub(r'\D', '', _FRANCE.sub('0', text))[-10:]}"
    return f"{kind}:{re.sub(r'\D', '', text) if kind == 'card' else text.lower()}"


def is_personal(found: re.Match) -> bool:
    """Whether a match of ``ENTITY`` is more than a number of the same length."""
    if found.lastgroup == "card":
        digits = re.sub(r"\D", "", found[0])
        return _check_digit(digits[:-1]) == digits[-1]
    if found.lastgroup == "phone" and found[0][0] not in "+(":
        return bool(_MARKED_PHONE.fullmatch(found[0]) or PHONE_WORDS.search(found.string, max(0, found.start() - 64), found.start()))
    return True


def find_mentions(text: str | None) -> list[list[Piece]]:
    """The pieces of every mention of an entity in a text; names have one or two."""
    found = [m for m in ENTITY.finditer(text or "") if is_personal(m)]
    mentions = [[Piece(*m.span(), m.lastgroup, m[0], canonical(m.lastgroup, m[0]))] for m in found if m.lastgroup != "name"]
    names = [m for m in found if m.lastgroup == "name"]
    if not names:
        return mentions
    first_name = lambda given: given.split(" ")[0].lower()
    genders: dict[tuple[str, str], str] = {}
    for m in names:
        told = [g for t in m["titles"].split() if (g := _TITLE_GENDER[t]) != "n"]
        person = (first_name(m["given"] or ""), m["family"].lower())
        if told or person not in genders:
            genders[person] = told[0] if told else "n"
    families = {family for _, family in genders}
    bearer: dict[str, str] = {}
    for given, family in genders:
        if len(given) > 2:
            bearer.setdefault(given, family)

    def family_piece(start: int, name: str) -> Piece:
        return Piece(start, start + len(name), "family", name, canonical("family", name))

    def given_piece(start: int, name: str, family: str) -> Piece:
        first = first_name(name)
        kind = "initial" if first[1] == "." else "given"
        return Piece(start, start + len(name), kind, name, f"{kind}:{genders[first, family]}:{first} {family}")

    for m in names:
        given = [given_piece(m.start("given"), m["given"], m["family"].lower())] if m["given"] else []
        mentions.append([*given, family_piece(m.start("family"), m["family"])])
    rest = ENTITY.sub(lambda m: "\0" * len(m[0]), text)
    before: Piece | None = None
    for m in _PLAIN_NAME.finditer(rest):
        name = m[0].lower()
        stands_alone = name not in ALSO_WORDS
        if before and before.end + 1 == m.start() and (before.text.lower(), name) in genders:
            if before.text.lower() not in ALSO_WORDS:
                mentions.pop()
            mentions.append([given_piece(before.start, before.text, name), family_piece(m.start(), m[0])])
            before = None
        elif name in bearer:
            before = given_piece(m.start(), m[0], bearer[name])
            if stands_alone:
                mentions.append([before])
        elif name in families:
            before = None
            if stands_alone:
                mentions.append([family_piece(m.start(), m[0])])
    return mentions


def entities(text: str | None) -> list[str]:
    return [piece.entity for mention in find_mentions(text) for piece in mention]


def _numbers(key: bytes, name: str, draw: int) -> Iterator[int]:
    """An endless stream of bytes that only the key's holder can repeat."""
    block = 0
    while True:
        yield from hmac.digest(key, f"{draw}:{block}:{name}".encode(), hashlib.sha256)
        block += 1


def _check_digit(digits: str) -> str:
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _redrawn(text: str, numbers: Iterator[int]) -> str:
    """Each digit and letter replaced by another of its alphabet; an accented letter by a plain one."""
    out = []
    for c in text:
        alphabet = _LETTERS.get(c) or (_ALPHABETS[3 if c.isupper() else 0] if c.isalpha() else None)
        out.append(str(next(numbers) % 10) if c.isdecimal() else alphabet[next(numbers) % len(alphabet)] if alphabet else c)
    return "".join(out)


def surrogate(piece: Piece, key: bytes, draw: int = 0) -> str:
    """The replacement for one piece; pieces of one entity agree in all but notation."""
    kind, text = piece.kind, piece.text
    numbers = _numbers(key, piece.entity, draw)
    if kind == "email":
        address, _, ending = text.lower().rpartition(".")
        return f"{_redrawn(address, numbers)}.{ending}"
    if kind == "ip":
        return ".".join(str(next(numbers) % 254 + 1) for _ in range(4))
    if kind in ("card", "phone"):
        old = piece.entity.partition(":")[2]
        new = _redrawn(old, numbers)
        if kind == "card":
            new = old[0] + new[1:-1]
            new += _check_digit(new)
        elif old[0] == "0":  # a number within the country stays one
            new = f"0{int(new[1]) or 1}{new[2:]}"
            new = new[1:] if _FRANCE.match(text) else new
        digits, lead = iter(new), len(re.sub(r"\D", "", text)) - len(new)
        out = []
        for c in text:
            if c.isdecimal() and lead > 0:  # the country's code stays
                lead -= 1
                out.append(c)
            else:
                out.append(next(digits) if c.isdecimal() else c)
        return "".join(out)
    if kind == "given":
        script = "cyrillic" if re.search("[а-яё]", text, re.I) else "latin"
        choices = GIVEN_NAMES[piece.entity.split(":")[1], script]
        # Later draws join several names, so that any number of people can share a family name.
        return "-".join(choices[next(numbers) % len(choices)] for _ in range(1 + draw // 4))
    return _redrawn(text, numbers)


def drawn_entity(piece: Piece, key: bytes, draw: int) -> str:
    """The entity that a surrogate stands for; given names are compared within a family name."""
    new = surrogate(piece, key, draw)
    if piece.kind == "given":
        return f"{piece.entity.rpartition(':')[0]}:{new.lower()} {piece.entity.rpartition(' ')[2]}"
    return canonical(piece.kind, new)


def draw_again(docs: DataFrame, key: bytes, most_draws: int = 50) -> DataFrame:
    """``entity`` and ``draw`` for the entities whose first surrogate clashes with another or a real one."""
    spark = docs.sparkSession

    @F.pandas_udf("array<struct<entity string, kind string, mention string>>")
    def mentions(texts: pd.Series) -> pd.Series:
        # Initials are too few to differ between all people.
        found = lambda t: [(p.entity, p.kind, p.text) for m in find_mentions(t) for p in m if p.kind != "initial"]
        return texts.map(found, na_action=None)

    @F.pandas_udf("string")
    def drawn(names: pd.Series, kinds: pd.Series, texts: pd.Series, draws: pd.Series) -> pd.Series:
        rows = zip(names, kinds, texts, draws)
        return pd.Series([drawn_entity(Piece(0, len(t), k, t, e), key, int(d)) for e, k, t, d in rows], dtype=object)

    path = work_dir(spark, "entities")
    found = docs.select(F.explode(mentions("text")).alias("m")).select("m.*")
    # One notation stands for the entity: all notations share the drawn digits and letters.
    found.groupBy("entity", "kind").agg(F.min("mention").alias("mention")).withColumn("draw", F.lit(0)).withColumn(
        "drawn", drawn("entity", "kind", "mention", "draw")
    ).write.parquet(f"{path}/0")
    for step in range(1, most_draws + 1):
        now = spark.read.parquet(f"{path}/{step - 1}")
        owner = now.groupBy("drawn").agg(F.min(F.struct("draw", "entity")).alias("first"), F.count("*").alias("n"))
        taken = owner.join(now.select(F.col("entity").alias("drawn")), "drawn", "left_semi").select("drawn", F.lit(True).alias("real"))
        contested = owner.where("n > 1").select("drawn", "first").join(taken, "drawn", "full")
        if contested.isEmpty():
            return now.where("draw > 0").select("entity", "draw")
        clash = F.coalesce("real", F.lit(False)) | (F.col("first.entity") != F.col("entity"))
        again = now.join(contested, "drawn", "left").withColumn("draw", F.col("draw") + F.coalesce(clash, F.lit(False)).cast("int"))
        again.select("entity", "kind", "mention", "draw").withColumn("drawn", drawn("entity", "kind", "mention", "draw")).write.parquet(
            f"{path}/{step}"
        )
    raise ValueError(f"surrogates still clash after {most_draws} draws; there are too many entities of one format")


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_entities``, the number of replaced mentions."""
    redraws = draw_again(docs, key)
    few = redraws.limit(CARRIED_REDRAWS + 1).collect()
    carried = {r["entity"]: r["draw"] for r in few} if len(few) <= CARRIED_REDRAWS else {}

    def rewritten(text: str | None, own: dict[str, int]) -> tuple[str | None, int]:
        if text is None:
            return None, 0
        mentions, out, at = find_mentions(text), [], 0
        for piece in sorted(p for m in mentions for p in m):
            out += [text[at : piece.start], surrogate(piece, key, own.get(piece.entity, 0))]
            at = piece.end
        return "".join([*out, text[at:]]), len(mentions)

    @F.pandas_udf("text string, n_entities long")
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rewritten(t, carried) for t in texts], columns=["text", "n_entities"])

    @F.pandas_udf("text string, n_entities long")
    def rewrite_with(texts: pd.Series, own: pd.Series) -> pd.DataFrame:
        pairs = [rewritten(t, {r["entity"]: r["draw"] for r in (o if o is not None else [])}) for t, o in zip(texts, own)]
        return pd.DataFrame(pairs, columns=["text", "n_entities"])

    if len(few) <= CARRIED_REDRAWS:
        done = docs.withColumn("_redraws", rewrite("text"))
    else:

        @F.pandas_udf("array<string>")
        def named(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: sorted(set(entities(t))), na_action=None)

        own = docs.select("doc_id", F.explode(named("text")).alias("entity")).join(redraws, "entity")
        own = own.groupBy("doc_id").agg(F.collect_set(F.struct("entity", "draw")).alias("_redraws"))
        done = docs.join(own, "doc_id", "left").withColumn("_redraws", rewrite_with("text", "_redraws"))
    return done.withColumns({"text": F.col("_redraws.text"), "n_entities": F.col("_redraws.n_entities")}).drop("_redraws")


def anonymise_documents(spark: SparkSession, source_dir: str, key: bytes = b"corpus surrogates") -> DataFrame:
    """Every document's text with its personal data replaced. Pass a secret ``key`` of your own."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return replace_entities(docs, key)
