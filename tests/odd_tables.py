"""Build small input tables of edge-case rows. All names, texts and malformed records are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from litlode.sources.tables import SCHEMAS

DAY = datetime(2015, 6, 1, 23, 30)

# Each term co-occurs only with its neighbours in this list, creating a long path in the graph.
SYNONYM_CHAIN = [f"relay{letter}" for letter in "qazwsxedcrfvtgbyhnuj"]

DESCRIPTORS = [
    ("Aspirin", ["D02.1"]),
    ("Caffeine", ["D03.1"]),
    ("Insulin", ["D06.1", "D12.6"]),
    ("Albumin", ["D12.7", "D06.2"]),
    ("Fever", ["G07.1", "C23.8", "C23.8.4", "C01"]),
    ("Asthma", ["", "C08.1", "C23.9", "D01"]),
    ("Heart Failure", ["C14.2"]),
    ("Liver", ["A03.6", "c01"]),
    ("Female", []),
    ("Kel-2", ["D120.1"]),
    ("Toxin", ["D12.9"]),
    ("TOXIN", ["D05"]),
    ("Failure", ["C14"]),
    ("Heart  Failure", ["C14.3"]),
    ("Failure Rate, Acute", ["C14.2.1"]),
    ("aspirin", ["D02.2"]),
    ("Zinc ", ["D01.1"]),
    ("Zn", ["D01.2"]),
    ("+", ["D01.3"]),
    (" ", ["D01.4"]),
    ("Ménière", ["C09.1"]),
    ("Gout", ["C05.1"]),
    ("Liver", ["C06"]),
    ("Pepsin", ["D12.1"]),
    ("Renin", ["D12.2"]),
    ("Salt & Soda", ["D01.5"]),
    ("", ["D01.6"]),
    *(
        (name, [("D09", "D12.3", "C30.1")[i % 3]])
        for i, name in enumerate(SYNONYM_CHAIN)
    ),
]

WORDS = (
    "aspirin caffeine insulin albumin fever asthma kel-2 toxin gout pepsin zn failure heart Heart Aspirin zinc "
    "prealbumin binds lowers Binds in of the with daily dose level 12 , + ( ) . . . ! ? rate acute stone pebble"
).split()

# One paragraph for each match precedence rule.
EXAMPLE_ARTICLE = b"""<!DOCTYPE article SYSTEM "absent.dtd">
<article>
  <front><article-title>On aspirin, albumin and fever</article-title>
    <abstract><p>We gave <italic>aspirin</italic> daily. The albumin rose and fever fell.</p></abstract></front>
  <body>
    <p>Both insulin and caffeine bind albumin in asthma and fever.</p>
    <p>First insulin was tried. Then caffeine, albumin and fever were noted.</p>
    <p>Aspirin binds albumin in fever.</p>
    <p>We saw aspirin and prealbumin in fever.</p>
    <p>Of caffeine: <list><list-item><p>albumin in asthma.</p></list-item></list></p>
    <p/>
  </body>
</article>"""


def make_descriptor_xml(name, tree_numbers):
    numbers_xml = "".join(
        f"<TreeNumber>{number}</TreeNumber>" for number in tree_numbers
    )
    return (
        '<DescriptorRecord DescriptorClass="1"><See><DescriptorName><String>Decoy</String></DescriptorName></See>'
        f"<DescriptorName><String>{escape(name)}</String></DescriptorName>"
        f"<TreeNumberList>{numbers_xml}</TreeNumberList></DescriptorRecord>"
    )


def make_article_xml(*paragraphs, years=(2005,), title=" A <i>small</i>\n study "):
    dates = "".join(f"<pub-date><year>{year}</year></pub-date>" for year in years)
    front = f"<front><article-meta><title-group><article-title>{title}</article-title></title-group>{dates}"
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"<article>{front}</article-meta></front>{body}<back><year>1900</year></back></article>".encode()


def page(page_id, *revisions):
    revisions_xml = "".join(
        f"<revision><contributor><id>7</id></contributor><id>{revision_id}</id>"
        + ("" if text is None else f'<text xml:space="preserve">{escape(text)}</text>')
        + "</revision>"
        for revision_id, text in revisions
    )
    return (
        f"<page><title>Page {page_id}</title><id>{page_id}</id>{revisions_xml}</page>"
    )


def make_random_text(draw, length):
    return " ".join(draw.choices(WORDS, k=length))


def descriptor_records(draw):
    records = [make_descriptor_xml(*entry) for entry in DESCRIPTORS]
    records[3:3] = [None, records[0][:90], "<Other/>", "<DescriptorRecord/>", ""]
    return [(7 * i - 20, record) for i, record in enumerate(records)]


def article_files(draw):
    accented_xml = (
        "<article><p>caféfeine binds albumin. In fever ménière.</p></article>"
    )
    contents = [
        EXAMPLE_ARTICLE,
        None,
        b"",
        b"<article><p>cut",
        b"<article><p><b>crossed</p></b></article>",
        b'<!DOCTYPE article SYSTEM "absent.dtd"><article><p>&alpha;</p></article>',
        b"<article><p>\xff\xfe</p></article>",
        b"<article><x:p>unbound prefix</x:p></article>",
        b'<?xml version="1.0" encoding="no-such-thing"?><article/>',
        b'<article xmlns="urn:x"><p>aspirin albumin fever</p></article>',
        b"<p>aspirin albumin fever</p>",
        ('<?xml version="1.0" encoding="ISO-8859-1"?>' + accented_xml).encode(
            "latin-1"
        ),
        ('<?xml version="1.0" encoding="UTF-16"?>' + accented_xml).encode("utf-16"),
        accented_xml.encode("utf-8-sig"),
        make_article_xml(title="", years=()),
        make_article_xml(
            " \n", "toxin lowers gout", years=("12345", " 2001", "2013", "2012")
        ),
        make_article_xml(
            "toxin binds binds toxin and kel-2-x lowers a--kel-2\r\nin  gout.\tFig. 2.5 is&#13;next"
        ),
        make_article_xml(
            "as<!-- no -->pi<?x y?>rin <![CDATA[<albumin> &#1;]]> fe&#118;er &#x3b1;&#x3B1;"
        ),
        make_article_xml(
            "HEART\tfailure (HF), heart failure ( HF ) or failure (HF). Gout (HF), gout (G) and fever (Fe)."
        ),
        make_article_xml(
            "heart failure rate, acute and heart. Failure of salt &amp; soda (SS",
            "&#38;#38; &amp;#12",
        ),
        make_article_xml("-".join(["kel"] * 5000) + " aspirin renin gout"),
        *(
            make_article_xml(f"{a} lowers {b}")
            for a, b in zip(SYNONYM_CHAIN, SYNONYM_CHAIN[1:])
            for _ in range(2)
        ),
        *(
            make_article_xml(
                *(make_random_text(draw, 9) for _ in range(2)),
                years=[draw.randint(2005, 2014)],
            )
            for _ in range(30)
        ),
        *[
            make_article_xml(
                "caffeine binds pepsin in asthma", make_random_text(draw, 12)
            )
        ]
        * 45,
    ]
    journals = [draw.choice(["j0", "j1", "j 2", "é", None]) for _ in contents]
    files = [
        (f"{journals[i]}/a{i}.nxml", journals[i], content)
        for i, content in enumerate(contents)
    ]
    paths = [
        "top.nxml",
        "j0/_a.nxml",
        ".j/deep/b c+%20:[1]*.nxml",
        "j0/.a.nxml",
        "j0/a.NXML",
        "j0/a.nxml.gz",
        ".nxml",
    ]
    files += [(path, None, EXAMPLE_ARTICLE) for path in paths]
    return [(path, journal, DAY, content) for path, journal, content in files]


def article_updates(draw):
    changes = [
        ("top.nxml", "put", 0, make_article_xml("zn renin asthma")),
        ("j0/_a.nxml", "put", -1, make_article_xml("zn renin fever")),
        ("j0/a.NXML", "put", 1, make_article_xml("insulin renin fever")),
        (".j/deep/b c+%20:[1]*.nxml", "put", 1, b"<cut"),
        ("new/gone.nxml", "delete", 5, make_article_xml("caffeine renin gout")),
        ("new/gone.nxml", "put", 4, make_article_xml("caffeine renin asthma")),
        ("new/back.nxml", "delete", 1, None),
        (
            "new/back.nxml",
            "put",
            1,
            make_article_xml("zn renin fever", "zn renin fever"),
        ),
        ("new/null.nxml", "put", 1, None),
        ("top.nxml", "PUT", 9, EXAMPLE_ARTICLE),
        ("top.nxml", None, 9, EXAMPLE_ARTICLE),
        ("top.nxml", "delete", None, None),
        *(
            (file[0], "delete", 2, None)
            for file in article_files(random.Random(0))[60:100:4]
        ),
        *(
            (
                "new/hot.nxml",
                "put",
                draw.randint(0, 3),
                make_article_xml(make_random_text(draw, 20)),
            )
            for _ in range(12)
        ),
    ]
    rows = []
    for update_id, (path, change_type, days, content) in enumerate(changes):
        modified_at = None if days is None else DAY + timedelta(days)
        received_at = DAY + timedelta(draw.randint(9, 14))
        rows.append(
            (update_id, path, "new", change_type, modified_at, received_at, content)
        )
    return rows + rows[::3]


def vocabulary_files(draw):
    vocabulary = {
        "proteins": ["Fever", "", "fever "],
        "chemicals": ["İNSULİN", "Gout", "Gout", ""],
        "diseases": [],
    }
    valid = json.dumps(vocabulary)
    contents = [
        valid,
        json.dumps(
            {**vocabulary, "notes": {"chemicals": 1}}, indent=2, ensure_ascii=False
        ),
        *(
            json.dumps({**vocabulary, "diseases": invalid})
            for invalid in (None, "gout", ["gout", 5], [None], [["gout"]], [True], {})
        ),
        json.dumps({"chemicals": [], "Diseases": [], "proteins": []}),
        *(
            None,
            "",
            "null",
            valid[:-1],
            valid + "]",
            valid + valid,
            f"{valid},{valid}",
            f"[{valid}]",
        ),
        valid.replace('"', "'"),
    ]
    return [
        (f"{'_' * (i % 2)}list {i}.json", content) for i, content in enumerate(contents)
    ]


def term_additions(draw):
    kinds = ["chemical", "protein", "disease", "chemical", "Protein", None]
    terms = [
        "Stone",
        "stone",
        "aspirin",
        "daily dose",
        " level",
        "ÉTHER",
        "fever",
        "",
        None,
    ]
    timestamps = [DAY, DAY + timedelta(minutes=1), DAY - timedelta(days=3), None]
    rows = [
        (i, draw.choice(kinds), draw.choice(terms), None, draw.choice(timestamps))
        for i in range(60)
    ]
    return rows + rows[::4]


def word_vectors(draw):
    def make_axis_vector(axis, length=1.0):
        return [length * (axis == dim) for dim in range(100)]

    def make_unit_vector(angle):
        return [0.0] * 10 + [math.cos(angle), math.sin(angle)] + [0.0] * 88

    words = "aspirin albumin toxin Insulin daily dose level Tablet x2 naïve rate acute".split() + [
        "",
        "heart failure",
    ]
    return [
        *((word, [draw.gauss(0, 1) for _ in range(4)] + [0.0] * 96) for word in words),
        ("fever", make_axis_vector(20)),
        ("lowers", make_axis_vector(20, 0.1)[:30] + make_axis_vector(30)[30:]),
        ("asthma", make_axis_vector(21)),
        *(
            (word, make_axis_vector(21, length))
            for word, length in (
                ("stone", 3.0),
                ("pebble", 1e-30),
                ("grit", 1e30),
                ("sand", 2.0),
            )
        ),
        ("renin", make_unit_vector(0)),
        *(
            ("step" + letter, make_unit_vector(0.2 * (i + 1) ** 1.01))
            for i, letter in enumerate("abcdefghijklmnop")
        ),
        ("caffeine", [0.0] * 100),
        ("gout", [1.0] * 99),
        *(
            (word, [invalid] + [1.0] * 99)
            for word, invalid in (
                ("pepsin", None),
                ("zn", math.nan),
                ("failure", -math.inf),
            )
        ),
    ]


def tag_lexicon(draw):
    entries = "binds VBZ 5, binds NNS 2, lowers VBZ 3, lowers VBP 3, in IN 9, the DT 9, Heart NNP 1, heart NN 8, . . 9"
    rows = [
        (word, tag, int(count))
        for word, tag, count in map(str.split, entries.split(", "))
    ]
    return rows + [
        ("dose", "VB", None),
        ("dose", "NN", 0),
        ("level", "VB", None),
        ("level", "JJ", -1),
    ]


def wiki_pages(draw):
    pages = [
        page(
            1,
            (5, " Hi & bye "),
            (9, "aspirin albumin\nfever\n\n\ncafféeine pepsin asthma"),
            (6, "zn renin gout"),
        ),
        page(2, (7, ""), (8, None), ("x", "Paris is big")),
        page(2**63, (1, "toxin gout")),
        page(3, (4, "toxin fever"), (4, "toxin gout")),
        page(4, (1, "ΟΔΟΣ İs ǅ é Ⅷ-² 𝐀x a_b it's")).replace(
            "<page>", '<page xmlns="urn:x">'
        ),
        page(5),
        page(6, (1, "one")),
        page(7, (1, make_random_text(draw, 300))),
        page(8, (1, "stone tie tie tie pebble tie tie stone")),
        page(9, (1, "lost"))[:-9],
        None,
        "<other/>",
        *[page(10, (1, make_random_text(draw, 15)))] * 6,
    ]
    return [
        (100 - 3 * i, f"_export {i % 2}.xml.gz", xml) for i, xml in enumerate(pages)
    ]


def chain_weights(draw):
    return [
        ("bias", "", "A", 0.1),
        ("bias", "stray", "A", 9.0),
        ("emit", "W=tie", "B", 0.1),
        ("emit", "W=stone", "A", 900.0),
        ("emit", "W=pebble", "B", 1200.0),
        ("emit", "W=fever", "C", 5.0),
        ("emit", "W=οδος", "B", 0.7),
        ("emit", "IsCapitalized=true", "B", 1.3),
        ("other", "W=fever", "A", 5.0),
        ("trans", "A", "A", 0.3),
        ("trans", "B", "B", 0.3),
        ("trans", "B", "A", -0.7),
    ]


def annotated_sentences(draw):
    entities = {
        "aspirin": "B-chemical",
        "albumin": "B-protein",
        "heart": "B-disease",
        "failure": "I-disease",
    }
    subjects = ["Aspirin", "albumin", "the dose"]
    verbs = ["binds", "lowers"]
    rows = []
    for i in range(40):
        tokens = f"{draw.choice(subjects)} {draw.choice(verbs)} {draw.choice(['heart failure', 'albumin'])}".split()
        tokens *= 30 if i == 0 else 1
        tags = [
            "VBZ" if token in verbs else "DT" if token == "the" else "NN"
            for token in tokens
        ]
        labels = [entities.get(token.lower(), "O") for token in tokens]
        rows.append(
            (i, ("train", "train", "train", "test", None)[i % 5], tokens, tags, labels)
        )
    invalid = [
        (None, None),
        ([], []),
        (["a"], None),
        (["a", "b"], ["X"]),
        (["a", None], ["X", "X"]),
        (["a"], [""]),
    ]
    return (
        rows
        + rows[::7]
        + [
            (50 + i, "train", tokens, tags, tags)
            for i, (tokens, tags) in enumerate(invalid)
        ]
    )


def citation_abstracts(draw):
    abstracts = [None, "", *(make_random_text(draw, 60) for _ in range(10))]
    return [(i % 12, None, None, abstract) for i, abstract in enumerate(abstracts * 2)]


TABLES = (
    annotated_sentences,
    article_files,
    article_updates,
    chain_weights,
    citation_abstracts,
    descriptor_records,
    tag_lexicon,
    term_additions,
    vocabulary_files,
    wiki_pages,
    word_vectors,
)


def write_table(path, table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir, **overrides):
    """Write every table with its rows in random order. `overrides` maps table names to replacement rows."""
    for factory in TABLES:
        rows = overrides.get(factory.__name__, factory(random.Random(0)))
        write_table(
            f"{output_dir}/{factory.__name__}.parquet",
            factory.__name__,
            random.Random(1).sample(rows, len(rows)),
        )
    return str(output_dir)
