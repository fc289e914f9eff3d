"""Page layouts with their article marked, made up to train the main-text model.

``keep`` opens a region of main text and ``drop`` one that is not, also inside
the other; everything starts as not main text.
"""

WORDS = "the council met on tuesday to discuss the new bridge and its cost to the town over several years"
LONG = f"<p>{WORDS}. {WORDS}. {WORDS}.</p>"
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>World news</a></li><li><a href='/c'>Sport</a></li></ul>"
LINKS = "<ul><li><a href='/x'>Ten bridges you must see</a></li><li><a href='/y'>What the town spends</a></li></ul>"
COMMENT = f"<div class='comment'><p>{WORDS}, says I.</p></div>"

LAYOUTS = (
    f"""<html><head><title>Bridge</title></head><body><nav>{MENU}</nav><div class="ad">Buy our shoes today.</div>
    <article keep><h1>New bridge</h1>{LONG}<p>Short line.</p><h2>Cost</h2>{LONG}</article>
    <footer>Copyright 2020 The Paper</footer></body></html>""",
    f"""<html><body><header><h1>The Paper</h1>{MENU}</header><aside class="sidebar"><h3>Related</h3>{LINKS}</aside>
    <main keep><h1>New bridge</h1>{LONG}<ul><li>one reason</li><li>{WORDS}</li></ul><blockquote>{WORDS}</blockquote>
    <section class="comments" drop><h2>Comments</h2>{COMMENT}{COMMENT}</section></main>
    <footer><p>All rights reserved by the paper and its owners.</p></footer></body></html>""",
    f"""<html><body><div id="header"><a href="/">The Paper</a></div><div id="menu">{MENU}</div>
    <div id="content" keep><h2>New bridge</h2>{LONG}{LONG}<table><tr><td>Year</td><td>Cost</td></tr></table></div>
    <div id="sidebar"><h3>Most read</h3>{LINKS}<p>Sign up for our daily letter and read more of it.</p></div>
    <div id="footer"><p>Contact us by post or telephone on working days.</p></div></body></html>""",
    f"""<html><body><div class="cookie-notice"><p>We use cookies to make this site better for you and for us.</p>
    <button>Accept</button></div><div class="wrapper"><div class="post-body" keep><p>Lead line.</p>{LONG}
    <div class="advert" drop><p>Sponsored: new cars at low prices, come and see them this week.</p></div>{LONG}
    <pre>x = 1</pre></div><form><label>Your mail</label><input><p>We never share your address with others.</p></form>
    <div id="comments"><h3>3 replies</h3>{COMMENT}{COMMENT}</div></div></body></html>""",
    f"""<html><body><nav class="breadcrumb"><a href="/">Home</a> <a href="/n">News</a></nav>
    <article keep><header><h1>New bridge</h1><p>By a reporter</p></header><section><h2>Plan</h2>{LONG}</section>
    <section><h2>Cost</h2>{LONG}<figure><figcaption>The old bridge</figcaption></figure></section>
    <div class="share social" drop><a href="/f">Share</a> <a href="/t">Post</a></div>
    <aside drop><h3>Read more</h3>{LINKS}</aside><form class="newsletter" drop><p>Subscribe to our letter now.</p></form>
    </article><section id="respond"><h3>Leave a reply</h3><p>Your address will not be published.</p></section>
    <footer>{MENU}</footer></body></html>""",
    f"""<html><body><div class="banner promo">Sale ends soon, everything must go this week.</div>{LONG.replace("<p>", "<p keep>")}
    {LONG.replace("<p>", "<p keep>")}<div class="related"><h4>Related</h4>{LINKS}</div><p keep>{WORDS}</p></body></html>""",
    f"""<html><body><div role="navigation">{MENU}</div><div role="main" keep><div class="entry"><h1>New bridge</h1>{LONG}
    <ol><li>{WORDS}</li><li>first step</li></ol></div><div class="discussion comments-area" drop><ol><li>{WORDS}</li>
    <li>{WORDS}</li></ol></div></div><div class="popup modal"><p>Log in to read more articles on this site.</p></div>
    </body></html>""",
    # Lists of links that belong to the article.
    f"""<html><body><nav>{MENU}</nav><article keep><h1>New bridge</h1>{LONG}<h2>Sources</h2>{LINKS}</article>
    <footer>{MENU}</footer></body></html>""",
    f"""<html><body><header>{MENU}</header><article keep>{LONG}{LONG}<h3>References</h3><ol><li><a href="/r">The town's report</a></li>
    <li><a href="/s">Minutes of the council</a></li></ol></article><aside>{LINKS}</aside></body></html>""",
)

# Names that say nothing: the length of the text itself has to tell.
UNNAMED = (
    f"""<html><body><div class="c1"><div class="c2">{MENU}</div><div class="x7" keep><div>{LONG}</div><div><p>Short line.</p>
    {LONG}</div></div><div class="c3">{LINKS}</div><div class="c4">Contact us by post.</div></div></body></html>""",
    f"""<html><body><div>{MENU}</div><div><div keep><h1>New bridge</h1>{LONG}{LONG}{LONG}</div></div><div>{MENU}</div></body></html>""",
    f"""<html><body><table><tr><td>{MENU}</td><td keep>{LONG}<p>Short line.</p>{LONG}</td></tr></table><div>{LINKS}</div></body></html>""",
)

# The named layouts also with articles of a few short lines.
PAGES = (*LAYOUTS, *UNNAMED, *(page.replace(LONG, "<p>The council met on tuesday.</p>") for page in LAYOUTS))
