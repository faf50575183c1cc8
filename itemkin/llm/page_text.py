"""Main text of web pages: flat text blocks judged by a small decision tree.

A page is read as a flat list of text blocks, which end at block-level tags.
Each block is described by its number of words and the share of them inside
links, by the same two figures of the blocks before and after it, and by two
facts about the elements around it: whether one is an article, and whether one
is named as a menu, header, footer, sidebar, notice, advert, form or comments,
by its tag, role, class or id. A decision tree, trained on the blocks of the
labelled pages below, tells which blocks belong to the article. The two
facts are needed because an advert and a short paragraph can have the same
number of words and no links; where nothing is named, words and links decide.

Names can mislead, so three limits hold. A form, or an element with a name such
as "content-with-sidebar", isn't set apart if it holds most of the article (on
pages without an article element: most of the text). What lies around <main>
doesn't count inside it. A named inline element, such as a share link at the
end of a paragraph, doesn't set the rest of its block apart.

Kept blocks are joined in page order by one space. Character references are
decoded, white space inside a block becomes one space, and nothing is cut.
Null and empty pages, and pages without an article, give an empty text.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession, functions as F

FEATURES = ["n_words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after",
            "in_article", "set_apart"]

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style title template textarea select option button svg math object iframe noscript canvas "
             "audio video datalist head".split())
APART_TAGS = set("nav footer aside form menu dialog search".split())
APART_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar "
                  "toolbar".split())
APART_NAMES = set("ad ads advert adverts advertisement advertising adsense adslot banner sponsor sponsored promo promotion "
                  "nav navbar navigation menu breadcrumb breadcrumbs masthead header topbar footer sidebar aside widget "
                  "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription "
                  "signup login comment comments disqus reply replies respond discussion share sharing social related "
                  "recommended pagination pager toolbar copyright disclaimer form search".split())
#: Names of text by readers, which can be longer than the article.
READER_NAMES = set("comment comments disqus reply replies respond discussion".split())
#: An end tag that may be left out: the tag's start closes an open element of these.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words that may stand beside a reader name when an article element is one comment of many.
COMMENT_PARTS = READER_NAMES | set("item body thread list user reader box".split())
COMMENT_END = re.compile(r"(?<=<!--)-?>|--!?>")
#: A character reference with more digits than any character has.
LONG_REFERENCE = re.compile(r"&#0*[1-9][0-9]{9,}")


OUTSIDE = (False, False, False, -1, False)


class _Blocks(HTMLParser):
    """Collects ``(text, linked words, in article, set apart, wrapper)`` for each block.

    ``wrapper`` is the place in ``wrappers`` of the innermost element around the
    block that may be set apart, depending on how much it holds, or -1.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool, int, bool]] = []  # tag, unseen, in article, set apart, wrapper, in link
        self.blocks: list[tuple[str, int, bool, bool, int]] = []
        self.wrappers: list[tuple[int, bool, bool]] = []  # wrapper around it, in article, is a form
        self.pieces: list[str] = []
        self.linked = 0
        self.where: tuple[bool, bool, int] | None = None
        self.state = OUTSIDE

    # Broken markup is skipped as browsers skip it: an unknown "<![" section ends at the next ">", and a
    # comment or tag that is never closed goes on to the end of the page. None of it is text.

    def parse_comment(self, i: int, report: int = 1) -> int:
        found = COMMENT_END.search(self.rawdata, i + 4)
        return found.end() if found else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def parse_html_declaration(self, i: int) -> int:
        return self._closed(super().parse_html_declaration(i))

    def parse_pi(self, i: int) -> int:
        return self._closed(super().parse_pi(i))

    def parse_starttag(self, i: int) -> int:
        return self._closed(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._closed(super().parse_endtag(i))

    def _closed(self, end: int) -> int:
        return end if end >= 0 else len(self.rawdata)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.linked, *self.where))
        self.pieces, self.linked, self.where = [], 0, None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in CLOSES and self.open and self.open[-1][0] in CLOSES[tag]:
            self.handle_endtag(self.open[-1][0])
        unseen, article, apart, wrapper, link = self.state
        own_article = tag in ("article", "main")
        named = dict(attrs)
        if tag not in ("html", "body", "article", "main"):
            names = f"{named.get('id') or ''} {named.get('class') or ''}".split()
            names = [{w.lower() for w in WORD.findall(n)} for n in names if not re.match("(has|with|no|without)-", n)]
            listed = APART_NAMES - {"header"} if article else APART_NAMES  # an article's own header holds its headline
            apart = (apart or tag in APART_TAGS - {"form"} or (tag == "header" and not article)
                     or (named.get("role") or "").lower() in APART_ROLES
                     or any(words and words <= listed or words & READER_NAMES for words in names))
            if tag == "form" or any(words & listed for words in names):
                self.wrappers.append((wrapper, article, tag == "form"))
                wrapper = len(self.wrappers) - 1
        elif tag == "main":
            apart, wrapper = False, -1
        elif tag == "article":  # readers' comments are often articles of their own
            names = [{w.lower() for w in WORD.findall(n)} for n in f"{named.get('id') or ''} {named.get('class') or ''}".split()]
            apart = apart or any(words & READER_NAMES and words <= COMMENT_PARTS for words in names)
        self.state = (unseen or tag in UNSEEN, article or own_article, apart, wrapper, link or tag == "a")
        self.open.append((tag, *self.state))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            del self.open[at:]
            self.state = self.open[-1][1:] if self.open else OUTSIDE

    def handle_data(self, data: str) -> None:
        unseen, article, apart, wrapper, link = self.state
        if unseen:
            return
        if not data.isspace():
            # Within a block only inline elements differ; the text outside them decides.
            self.where = min(self.where or (True, True, len(self.wrappers)), (article, apart, wrapper))
        self.pieces.append(data)
        if link:
            self.linked += len(data.split())

    def set_apart(self) -> list[bool]:
        """Whether each block is set apart, now that it's known how much each wrapper holds."""
        held = [(len(text) * (1 - min(linked / len(text.split()), 1)), article, wrapper)
                for text, linked, article, apart, wrapper in self.blocks if not apart]
        has_article = any(article for _, article, _ in held)
        total = sum(size for size, article, _ in held if article or not has_article)
        sizes, counts = [0.0] * len(self.wrappers), [0] * len(self.wrappers)
        for size, article, wrapper in held:
            if wrapper >= 0 and (article or not has_article):
                sizes[wrapper] += size
                counts[wrapper] += 1
        for i in range(len(self.wrappers) - 1, -1, -1):
            if (outer := self.wrappers[i][0]) >= 0:
                sizes[outer] += sizes[i]
                counts[outer] += counts[i]
        marks = []
        for (outer, in_article, form), size, count in zip(self.wrappers, sizes, counts):
            # A single block is an advert or notice, unless it's an article or the only text.
            whole = count > 1 or (has_article and not in_article) or (form and size == total)
            marks.append((outer >= 0 and marks[outer]) or not (whole and 2 * size > total))
        return [apart or (wrapper >= 0 and marks[wrapper]) for _, _, _, apart, wrapper in self.blocks]


def page_blocks(html: str | None) -> list[tuple[str, list[float]]]:
    """Text and features of each block of a page, in page order."""
    reader = _Blocks()
    reader.feed(LONG_REFERENCE.sub("&#1114112", html or ""))
    reader.close()
    reader.end_block()
    sizes = [(float(len(text.split())), linked) for text, linked, *_ in reader.blocks]
    plain = [(0.0, 0.0), *[(n, min(linked / n, 1.0)) for n, linked in sizes], (0.0, 0.0)]
    return [(text, [*plain[i + 1], *plain[i], *plain[i + 2], float(article), float(apart)])
            for i, ((text, _, article, *_), apart) in enumerate(zip(reader.blocks, reader.set_apart()))]


#: Made-up pages for training. Blocks whose text starts with "+" belong to the article.
LABELLED_PAGES = [
    """<header><a href="/">Daily Post</a></header><nav><a href="/a">News</a> <a href="/b">Sport</a></nav>
    <article><h1>+Harbour bridge reopens</h1><p>+After two years of repairs the bridge carries traffic again.</p>
    <p>+See <a href="/plan">the plan of the works</a> for details of each phase and its cost.</p><p>+Quiet.</p></article>
    <aside>Most read today in your area</aside><footer>All rights reserved by the publisher of this page</footer>""",
    """<div class="menu"><a href="/">Home</a><a href="/c">Contact</a></div><div class="ad">Buy our lamps now and save
    a lot of money this week only</div><div class="text"><h2>+Growing beans</h2><p>+Beans like warm soil and a sunny
    wall, and they need water when they flower.</p><p>+Pick them young.</p></div>
    <div class="comments"><p>I planted mine in May and they all came up within ten days, thank you.</p></div>""",
    """<div class="cookie-notice">We use cookies to measure how visitors read this site</div><main><h1>+Old maps</h1>
    <p>+<a href="/map">The map of 1720</a></p><p>+It shows the river before the canal was dug.</p></main>
    <form>Your name and address <input></form><ul class="related"><li><a href="/x">Ten more maps</a></li></ul>""",
    """<article><p>+Short.</p><div class="ad">Cheap flights to the coast</div><p>+The second paragraph follows the
    advert and goes on for a while.</p><p>+<a href="/1">One link</a></p><div class="share">Tell friends</div></article>
    <div><a href="/1">Earlier story</a> <a href="/2">Later story</a></div>""",
    """<p>+A page without any frame at all still has its text in plain paragraphs.</p><p>+Brief.</p>
    <p><a href="/k">Back to the list of pages</a></p><div><a href="/l">Site map</a> <a href="/m">Imprint</a></div>
    <footer>Copyright</footer>""",
    """<form id="aspnetForm"><div class="menu"><a href="/">Start</a></div><div id="text"><h1>+Repairing a clock</h1>
    <p>+Take the hands off first and keep the screws in a cup.</p><p>+Then oil the wheels. <a class="share" href="/s">Share</a></p>
    </div><div class="footer">Opening hours of the shop and the way there</div></form>""",
    """<div class="layout-sidebar-right"><article><h1>+Winter birds</h1><p>+Finches stay near the feeder all day long.</p>
    </article><div class="sidebar">Walks and talks in the reserve this month</div></div>""",
]


def composed_pages(count: int = 300, seed: int = 1) -> list[str]:
    """More labelled pages, put together at random from the blocks that pages consist of.

    An article has paragraphs of any length, some with links, and adverts between them. Around it are rows
    of links with short captions, and half of the pages don't name or mark them in any way. There, only
    the length of a caption and the links before and after it tell it from a short paragraph.
    """
    pick = random.Random(seed)
    words = lambda n: " ".join(["word"] * n)

    def paragraph(framed: bool) -> str:
        n = pick.choice([pick.randint(1, 6), pick.randint(5, 25), pick.randint(20, 90)])
        linked = pick.choice([0, 0, 0, 0, pick.randint(0, n // 2), n if framed else 0])
        return f"<p>+{words(n - linked)}{' ' * (linked < n)}<a>{words(linked)}</a></p>"

    def frame(named: bool) -> str:
        row = lambda: "".join(f"<div><a>{words(pick.randint(1, 9))}</a></div>" for _ in range(pick.randint(1, 3)))
        if named:  # texts of any length, anywhere among the links
            mixed = [pick.choice([row(), f"<div>{words(pick.randint(1, 60))}</div>"]) for _ in range(pick.randint(1, 8))]
            return f"<aside>{''.join(mixed)}</aside>"
        return row() + "".join(f"<div>{words(pick.randint(1, 4))}</div>{row()}" for _ in range(pick.randint(0, 3)))

    pages = []
    for _ in range(count):
        framed, named = pick.random() < 0.5, pick.random() < 0.5
        headline = pick.choice(["", f"<h1>+{words(pick.randint(3, 9))}</h1>"])
        advert = lambda: pick.choice(["", "", "", f'<div class="ad">{words(pick.randint(1, 60))}</div>'])
        text = headline + "".join(paragraph(framed) + advert() for _ in range(pick.choice([1, pick.randint(2, 12)])))
        pages.append(f"{frame(named)}{'<article>' if framed else '<div>'}{text}{'</article>' if framed else '</div>'}{frame(named)}")
    return pages


def block_tree(spark: SparkSession, max_depth: int = 6) -> str:
    """The decision tree trained on ``LABELLED_PAGES`` and ``composed_pages``, as Spark prints it."""
    rows = [(float(text.startswith("+")), features)
            for page in LABELLED_PAGES + composed_pages() for text, features in page_blocks(page)]
    table = spark.createDataFrame(rows, "label double, features array<double>").coalesce(1)
    model = DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=5, seed=1).fit(
        table.select("label", array_to_vector("features").alias("features")))
    return model.toDebugString


def _decision(lines: list[str], features: Column) -> Column:
    """The printed tree as an expression over the array of features."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split()[-1]) == 1.0)
    feature, cutoff = re.search(r"feature (\d+) <= ([-\d.eE]+)", line).groups()
    low = _decision(lines, features)
    lines.pop(0)  # the matching Else
    high = _decision(lines, features)
    return F.when(features[int(feature)] <= float(cutoff), low).otherwise(high)


def main_text(spark: SparkSession, html: str) -> Column:
    """Main text of the page in column ``html``."""
    tree = block_tree(spark).splitlines()[1:]

    @F.arrow_udf("array<struct<text:string,features:array<double>>>")
    def blocks(pages: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("text", pa.string()), ("features", pa.list_(pa.float64()))]))
        return pa.array([[{"text": t, "features": f} for t, f in page_blocks(p.as_py())] for p in pages], kind)

    kept = F.filter(blocks(F.col(html)), lambda block: _decision(list(tree), block["features"]))
    return F.array_join(F.transform(kept, lambda block: block["text"]), " ")
