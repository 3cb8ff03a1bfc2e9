"""Synthetic pages modeled on common site layouts. They are held out from weight training."""

import random

WORDS = "the river rose all night and by morning lower town was cut off from old mill road".split()
LINKS = "".join(f"<li><a href='/{word}'>{word.title()}</a></li>" for word in WORDS[:7])

# Uppercase placeholders are main text. A placeholder's name determines how its text is generated.
LAYOUTS = {
    "blog": """
        <title>{HEAD} - {line}</title><body class="single postid-7 has-sidebar"><div id=page>
        <header id=masthead><p class=site-title><a href=/>{line}</a></p><nav><ul>{links}</ul></nav>
        </header><div id=content class=site-content><main id=primary>
        <article class="post type-post category-recipes tag-cookies"><header class=entry-header>
        <h1 class=entry-title>{HEAD}</h1></header><div class=entry-content><p>{TEXT}</p>
        <h2>{LINE}</h2><p>{TEXT}</p><ol><li>{LINE}<li>{LINE}</ol><p>{TEXT}</p>
        <div class="sd-sharing"><h3>Share this:</h3><ul>{links}</ul></div></div></article>
        <div id=comments class=comments-area><h2>2 thoughts on this</h2><ol class=comment-list>
        <li><article class=comment-body><footer>{line}</footer><div class=comment-content>
        <p>{text}</p><p>{text}</p></div></article></ol></div></main><aside id=secondary>
        <section class=widget><h2>{line}</h2><p>{text}</p></section></aside></div>
        <footer id=colophon>{line}</footer></div>""",
    "news": """
        <title>{HEAD}</title><div class=cookie-banner><p>{text}</p><button>OK</button></div>
        <div class=top-nav><ul>{links}</ul></div><div class=container><div class=col-8>
        <h1>{HEAD}</h1><div class=article-body><p>{TEXT}</p><p>{TEXT}</p>
        <div class="ad-slot ad-slot--inline"><p>{text}</p></div><figure><img src=x>
        <figcaption>{LINE}</figcaption></figure><p>{TEXT}</p><div class=related-links><ul>{links}
        </ul></div><p>{TEXT}</p></div></div><div class="col-4 right-rail"><h3>Most read</h3>
        <ul>{links}</ul><div class=newsletter><p>{text}</p></div></div></div>
        <div class=page-footer><p>{text}</p></div>""",
    "paper": """
        <nav><ul>{links}</ul></nav><article><h1>{HEAD}</h1><section id=introduction><h2>{LINE}</h2>
        <p>{TEXT}</p></section><section id=related-work><h2>{LINE}</h2><p>{TEXT}</p></section>
        <section id=social-impact><p>{TEXT}</p><table><tr><td>{LINE}<td>{LINE}</table><p>{TEXT}</p>
        </section></article><footer><p>{text}</p></footer>""",
    "manual": """
        <div class=wy-grid><div role=navigation><p>{line}</p><ul>{links}</ul></div>
        <div role=main class=document><div class=section><h1>{HEAD}</h1><p>{TEXT}</p>
        <div class=highlight><pre>{TEXT}</pre></div><div class=section><h2>{LINE}</h2><p>{TEXT}</p>
        <ul><li><p>{LINE}</p><li><p>{TEXT}</p></ul><p>{TEXT}</p></div></div></div>
        <div role=contentinfo><p>{text}</p></div></div>""",
    "tables": """
        <title>{HEAD}</title><table><tr><td colspan=2><b>{line}</b></td></tr><tr><td><ul>{links}
        </ul></td><td><h2>{HEAD}</h2><font>{TEXT}<br><br>{TEXT}<br><br>{TEXT}</font></td></tr>
        <tr><td colspan=2><a href=/>{line}</a> | <a href=/>{line}</a></td></tr></table>""",
    "scrambled": """
        <title>{HEAD}</title><div class=c1><div class=c2><ul>{links}</ul></div><div class=c3>
        <div class=c4><h1>{HEAD}</h1><p>{TEXT}</p><p>{TEXT}</p><blockquote>{TEXT}</blockquote>
        <p>{TEXT}</p></div><div class=c5><div class=c6><span>{line}</span><p>{text}</p></div>
        <div class=c6><span>{line}</span><p>{text}</p></div></div></div>
        <div class=c7><ul>{links}</ul><p>{line}</p></div></div>""",
    "bare": """
        <ul>{links}</ul><h1>{HEAD}</h1><p>{TEXT}</p><p>{TEXT}</p><h3>{LINE}</h3><p>{TEXT}</p>
        <section><h2>Comments</h2><div><p>{text}</p></div><div><p>{text}</p></div></section>
        <ul>{links}</ul>""",
    "wiki": """
        <title>{HEAD} - Wiki</title><div id=mw-page-base></div>
        <div id=content class=mw-body role=main><h1 id=firstHeading>{HEAD}</h1>
        <div id=bodyContent><div id=mw-content-text><div class=mw-parser-output><p>{TEXT}</p>
        <h2><span class=mw-headline>{LINE}</span></h2><p>{TEXT}</p><ul><li>{LINE}</li><li>{TEXT}
        </li></ul><p>{TEXT}</p></div></div><div id=catlinks><ul>{links}</ul></div></div></div>
        <div id=mw-navigation><h2>Navigation menu</h2><ul>{links}</ul></div><div id=footer><ul>
        <li>{text}</li></ul></div>""",
    "named boxes": """
        <title>{HEAD}</title><div id=header><div class=logo>{line}</div><div class=menu>
        <ul>{links}</ul></div></div><div class=notice>{text}</div><div id=main>
        <div class=content><h1>{HEAD}</h1><p>{TEXT}</p><div class=advert>{text}</div><p>{TEXT}
        </p><p>{LINE}</p></div><div class=sidebar><p>{text}</p></div><div class=comments>
        <div class=comment><p>{text}</p></div></div></div><div id=footer>{text}</div>""",
    "telling tags": """
        <title>{HEAD}</title><header><h1>{line}</h1><p>{text}</p><nav><ul>{links}</ul></nav>
        </header><main><article><h1>{HEAD}</h1><p>{TEXT}</p><aside><p>{text}</p></aside>
        <h2>{LINE}</h2><p>{TEXT}</p><form><p>{text}</p><input></form><p>{TEXT}</p><footer>
        <p>{text}</p></footer></article><section class=comments><h2>{line}</h2><p>{text}</p>
        </section></main><aside><p>{text}</p></aside><footer><p>{text}</p></footer>""",
    "motto": """
        <header><h1>{line}</h1><p>{text}</p><nav><ul>{links}</ul></nav></header><main><article>
        <h1>{HEAD}</h1><p>{TEXT}</p><p>{TEXT}</p></article></main><aside><p>{text}</p></aside>
        <footer><p>{text}</p></footer>""",
    "site name as headline": """
        <title>{line}</title><header><h1>{line}</h1></header><div class=cookie-notice><p>{text}
        </p></div><article><h2>{HEAD}</h2><p>{TEXT}</p><p>{TEXT}</p></article><footer>{line}
        </footer>""",
    "no headline": """
        <nav><ul>{links}</ul></nav><div class=cookie>{text}</div><aside><p>{text}</p></aside>
        <main><p>{TEXT}</p><p>{TEXT}</p></main><footer>{text}</footer>""",
    "sidebar first": """
        <div class=wrap><div class=sidebar><h2>{line}</h2><p>{text}</p></div><div class=post>
        <h2>{HEAD}</h2><p>{TEXT}</p><p>{TEXT}</p></div></div><div class=foot>{line}</div>""",
    "comments in the article": """
        <article><h1>{HEAD}</h1><p>{TEXT}</p><p>{TEXT}</p><div id=comments><div class=comment>
        <p>{text}</p></div><div class=comment><p>{text}</p></div></div></article>""",
    "marked paragraphs": """
        <article><h1>{HEAD}</h1><p>{TEXT}</p><p class=ad>{text}</p><p>{TEXT}</p>
        <p class=comment>{text}</p></article><p class=copyright>{text}</p>""",
    "recipe": """
        <nav><ul>{links}</ul></nav><main><h1>{HEAD}</h1><p>{TEXT}</p><div class=ingredients>
        <h2>{LINE}</h2><ul><li>{LINE}<li>{LINE}<li>{LINE}</ul></div><div class=steps><h2>{LINE}
        </h2><ol><li>{TEXT}<li>{TEXT}</ol></div></main><footer>{line}</footer>""",
    "glossary": """
        <article><h1>{HEAD}</h1><p>{TEXT}</p><dl><dt>{LINE}<dd>{TEXT}<dt>{LINE}<dd>{LINE}</dl>
        <details><summary>{LINE}</summary><p>{TEXT}</p></details><div class=note><p>{TEXT}</p>
        </div></article>""",
    "deeply nested": """
        <header><ul>{links}</ul></header><div><div><article><div><div><h1>{HEAD}</h1></div>
        </div><div><section><div><div><p>{TEXT}</p><p>{TEXT}</p></div></div></section><section>
        <div><div><h2>{LINE}</h2><p>{TEXT}</p></div></div></section></div></article></div></div>
        <footer>{line}</footer>""",
    "standfirst": """
        <nav><ul>{links}</ul></nav><article><header><h1>{HEAD}</h1><p class=standfirst>{TEXT}
        </p></header><div class=body><p>{TEXT}</p><div class=promo><p>{text}</p></div><p>{TEXT}
        </p><h2>{LINE}</h2><p>{TEXT}</p></div></article><footer>{text}</footer>""",
    "camel case": """
        <div class=siteHeader>{line}</div><div class=mainContent><h1>{HEAD}</h1>
        <div class=storyText>{TEXT}<br>{TEXT}</div><div class=userComments><div>{text}</div>
        </div></div><div class=pageFooter>{text}</div>""",
    "scrambled sidebar": """
        <div class=a1><ul>{links}</ul></div><div class=a2><div class=a3><h1>{HEAD}</h1><p>{TEXT}
        </p><p>{TEXT}</p></div><div class=a4><h3>{line}</h3><ul>{links}</ul><p>{text}</p></div>
        </div><div class=a5><p>{line}</p></div>""",
    "misleading ids": """
        <article><h1>{HEAD}</h1><p>{TEXT}</p><section id=cookies><h2>{LINE}</h2><p>{TEXT}</p>
        </section><div id=menu-design><h2>{LINE}</h2><p>{TEXT}</p></div>
        <section id=market-share><p>{TEXT}</p></section></article>""",
}


class _RandomTemplateFields(dict):
    def __init__(self, rng):
        super().__init__(links=LINKS)
        self.rng, self.lines = rng, []

    def __missing__(self, name):
        word_counts = {"head": [5, 9], "line": [2, 4, 6], "text": [12, 30, 80, 400]}[
            name.lower()
        ]
        text = " ".join(
            self.rng.choices(WORDS, k=self.rng.choice(word_counts))
        ).capitalize()
        text += "." * (name.lower() == "text")
        if name == "HEAD":
            self[name] = text
        if name.isupper():
            self.lines.append(text)
        return text


def render_page(layout, seed):
    """Render a page with the given layout and return its HTML and expected main text."""
    fields = _RandomTemplateFields(random.Random(seed))
    return LAYOUTS[layout].format_map(fields), "\n".join(fields.lines)
