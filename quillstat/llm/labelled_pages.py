"""Small labelled pages from which main-text extraction is trained.

All pages are made up. The attribute `main` marks an element that belongs to the article with all
it holds; `rest` marks an element inside that doesn't. Everything else is not part of the article.
"""

_P = "<p>The river rose again on Tuesday, and the mill stood still until the evening shift arrived.</p>"
_Q = "<p>Nobody was hurt.</p>"
_LINKS = '<ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Weather</a></li></ul>'

PAGES = [
    f"<html><head><title>x</title></head><body><nav>{_LINKS}</nav><div class='ad'>Buy two lamps and get one free.</div>"
    f"<article main><h1>Mill stands still</h1>{_P}{_Q}{_P}</article><footer>&copy; The Valley Post, all rights reserved.</footer></body></html>",
    f"<body><header><div class='logo'>The Post</div><nav class='menu'>{_LINKS}</nav></header><main><article main><header><h1>Flood</h1></header>"
    f"<section>{_P}<h2>Next steps</h2>{_P}<ul><li>Pumps arrive on Friday.</li><li>Roads stay closed.</li></ul></section></article></main>"
    f"<aside class='sidebar'><h3>Most read</h3>{_LINKS}</aside><footer><p>Contact us at the old station.</p></footer></body>",
    f"<body><div id='header'><p>Your local paper since 1901</p></div><div id='menu'>{_LINKS}</div><div id='content' main><h1>Harvest</h1>{_P}{_Q}{_P}"
    f"<blockquote>We have never seen so much rain in one week.</blockquote></div><div id='sidebar'><p>Subscribe to our letter for more stories like this one.</p></div>"
    f"<div id='footer'><p>Imprint and privacy</p></div></body>",
    f"<body><div class='cookie-notice banner'><p>We use cookies to make this site better for you.</p><button>Accept</button></div><div class='post entry' main>"
    f"<h2>A quiet year</h2>{_P}{_P}<div class='share social' rest><p>Share this story with friends</p></div></div>"
    f"<section class='comments' id='comments'><h3>Comments</h3><div class='comment'><p>Great story, thank you for writing it down so well.</p></div>"
    f"<div class='comment'><p>I do not agree with the part about the mill at all.</p></div></section></body>",
    f"<body><main main><h1>Bridge opens</h1>{_P}<table><tr><th>Year</th><th>Cars</th></tr><tr><td>1990</td><td>1,200</td></tr></table>{_P}"
    f"<div class='advert ad' rest><p>Shoes at half the price, only today and only here.</p></div>{_Q}"
    f"<form class='newsletter signup' rest><p>Get our best stories by mail every Sunday morning.</p></form>"
    f"<aside class='related' rest><h4>Related</h4>{_LINKS}</aside></main><footer class='site-footer'>{_LINKS}<p>Made in the valley</p></footer></body>",
    f"<body><div class='wrapper'><div class='breadcrumb'><a href='/'>Home</a></div><div class='article-body text' main><h1>Snow</h1>{_P}{_Q}"
    f"<figure><figcaption>The old bridge in January.</figcaption></figure><div>{_P}</div></div><div class='widget promo'><p>Win a trip to the coast this summer.</p></div></div></body>",
    f"<body><div class='notice alert'><p>This site will be down on Sunday for repairs.</p></div><section class='story' main><h1>School</h1><div>{_P}{_P}</div>{_Q}</section>"
    f"<section class='comments'><article class='comment reply'><p>My children go there and they like it very much indeed.</p></article></section>"
    f"<form action='/search'><p>Search all stories</p></form></body>",
    f"<body><h1 main>Plain page</h1>{_P.replace('<p>', '<p main>')}{_Q.replace('<p>', '<p main>')}{_P.replace('<p>', '<p main>')}</body>",
    f"<body><nav>{_LINKS}</nav><div class='modal popup consent'><p>Please choose how we may use your data on this site.</p></div>"
    f"<article main><h1>Market day</h1><p>To.</p>{_P}<p>It was.</p><aside class='pullquote ad sponsored' rest><p>Paid content by a maker of fine umbrellas.</p></aside>{_P}"
    f"<footer class='tags meta' rest><p>Filed under markets</p></footer></article><div class='pagination'><a href='/2'>Next</a></div></body>",
]
