"""Web pages labelled by hand, from which the main-text model is trained.

The attribute ``data-main`` marks the blocks that belong to the article.
"""

PAGES = [
    """<html><head><title>Tides</title></head><body>
<header><a href="/">Shore Post</a><nav><ul><li><a href="/n">News</a></li><li><a href="/s">Science</a></li></ul></nav></header>
<div class="cookie-notice"><p>We use cookies to improve this site. You can change this in your settings.</p><button>Accept</button></div>
<main><article><h1 data-main>Why the tide is late</h1><p data-main>Every harbour keeps its own time.</p>
<p data-main>The moon pulls the sea towards it, but the coast decides when the water can follow, and a long bay holds it back for hours.</p>
<div class="ad">Boots for every weather. Buy two pairs today.</div>
<p data-main>Sailors wrote these delays down.</p><div class="share"><a href="#">Share</a> <a href="#">Print</a></div></article></main>
<aside><h3>Most read</h3><ul><li><a href="/1">A new pier</a></li><li><a href="/2">Gulls return in spring</a></li></ul></aside>
<section id="comments"><h2>Comments</h2><p>I have lived here for forty years and never saw the tide come late, not once.</p><p>Nice piece.</p></section>
<footer>&copy; Shore Post. All rights reserved.</footer></body></html>""",
    """<html><body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About</a></li><li><a href="/c">Contact</a></li></ul></nav>
<div class="ad">Summer sale on all garden chairs, only this week.</div>
<article><h1 data-main>Pruning an old pear tree</h1><p data-main>Begin in late winter.</p><p data-main>Take out what is dead, then what crosses,
and leave the young wood that grows outwards so that light can reach the middle of the tree.</p><p data-main>Wait a year.</p></article>
<footer>Garden Notes, printed monthly.</footer></body></html>""",
    """<html><body><div id="top-menu"><a href="/">Start</a> <a href="/shop">Shop</a> <a href="/help">Help</a></div>
<div class="content"><h1 data-main>Repairing a bicycle chain</h1><div class="entry"><p data-main>A worn chain wears the gears with it.</p>
<ol><li data-main>Measure twelve links with a ruler.</li><li data-main>Push the pin out with the tool, but not all the way.</li></ol>
<pre data-main>12 links = 30.5 cm</pre><blockquote data-main>A clean chain is a quiet chain.</blockquote></div></div>
<div class="sidebar"><p>Subscribe to our letter and get news about bicycles each Monday.</p><form><label>Mail</label><button>Send</button></form></div>
<div class="comments"><div class="comment"><p>This worked for me on the first try, thank you so much for writing it up.</p></div></div>
<div id="footer"><p>Contact us by post at any time. Imprint and privacy.</p></div></body></html>""",
    """<html><body><header><h2>The Valley Paper</h2><p>News from the valley since long ago.</p></header>
<div class="banner promo"><p>Read all articles for one month without paying. Offer ends soon.</p></div>
<div class="post"><h2 data-main>Bridge opens again</h2><p data-main>The old bridge was opened to walkers on Sunday after two years of work on its piers.</p>
<p data-main>Cars must wait.</p><table><tr><td data-main>Length</td><td data-main>84 metres</td></tr></table>
<div class="related"><h3>Related</h3><a href="/x">Ferry stops</a> <a href="/y">River level</a></div></div>
<form action="/search"><input name="q"><label>Search this site</label></form><footer><ul><li><a href="/i">Imprint</a></li></ul></footer></body></html>""",
    """<html><body><div class="wrapper"><div class="breadcrumb"><a href="/">Home</a> / <a href="/k">Kitchen</a></div>
<section><h1 data-main>Bread without kneading</h1><p data-main>Time does the work.</p><p data-main>Mix flour, water, salt and very little yeast, cover
the bowl and leave it until the next day, when the dough has doubled.</p><h2 data-main>Baking</h2><p data-main>Use a hot pot with a lid.</p></section>
<section class="reader-comments"><h3>What readers say</h3><p>My bread was flat, perhaps the kitchen was too cold for it.</p></section></div>
<div role="alert" class="notice"><p>This site will be closed for repairs on Friday night.</p></div>
<footer><p>Kitchen Letters</p></footer></body></html>""",
    """<html><body><ul class="menu"><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul>
<p data-main>Some pages have no frame at all, only paragraphs one after the other.</p><p data-main>They are still articles.</p>
<p data-main>Most of them are old, and written by a single person who liked to write.</p></body></html>""",
    """<html><body><nav><a href="/">Front page</a></nav><article><header><h1 data-main>Snow in May</h1></header>
<p data-main>It fell in the night.</p><aside class="newsletter"><p>Get the weather by mail every morning.</p></aside>
<p data-main>By noon the fields were green again, and the farmers counted what was left of the blossom.</p>
<section class="comments"><p>We had ten centimetres up here, the dog loved it.</p><p>Same here.</p></section>
<footer><a href="/t">Weather</a> <a href="/u">Farming</a></footer></article><footer>Mountain News</footer></body></html>""",
    """<html><body><div class="ad">The new winter coats have arrived. They are warm and light, they keep out rain and wind, and they last for years.</div>
<div class="navigation"><a href="/1">All letters</a></div><div class="article-body"><h1 data-main>On keeping bees</h1><p data-main>Bees need little.</p>
<div class="advert">A holiday by the lake for the whole family: seven nights, breakfast and boats included, for less than you would think.</div>
<p data-main>A dry box, a sunny wall, and somebody who leaves them alone for most of the year.</p><p data-main>Start with two hives.</p>
<div class="sponsored">Our partner bank pays interest from the first day on. Open an account before the end of the month and get a gift.</div>
<p data-main>Then, if one of them fails in winter, the other can be divided in spring.</p></div>
<div id="ad-bottom">Hearing well again is easier than ever. Try the smallest device on the market for thirty days without any cost.</div></body></html>""",
    """<html><body><div class="cookie-consent"><p>We and our partners store information on your device in order to measure how this site is used. You may refuse.</p></div>
<div id="sidebar"><div class="widget"><p>About the author: she has written about rivers for twenty years and lives in a small house on an island.</p></div>
<div class="widget"><p>Archive of all months since the beginning of this journal, sorted by river and by season.</p></div></div>
<div id="main"><p data-main>The river rose.</p><p data-main>By the evening it had reached the second step of the church, where a line from the last century is cut
into the stone.</p><p data-main>It stopped there.</p></div><div class="popup"><p>Before you go: would you like to read more stories like this one? Leave us your address.</p></div>
<div id="comments"><div class="comment-text"><p>My grandmother told me about that line in the stone, and about the boat in the nave.</p></div>
<div class="comment-text"><p>Great photographs, although I think that the second one shows the bridge of another town.</p></div><div class="replies"><p>You are right, it has been changed. Thank you for telling us about it so quickly.</p></div></div>
<div class="footer"><p>This journal is written by volunteers. Texts may be reprinted if their source is named and a copy is sent to us.</p></div></body></html>""",
    """<html><body><header class="masthead"><p>The only paper that is printed on the island, every Thursday since the harbour was built.</p></header>
<form><p>Enter your name and your address below, and we will send you a free copy of the next number.</p></form>
<aside><p>Also in this number: the winter timetable, a recipe for fish soup and the results of the rowing race.</p></aside>
<article><h1 data-main>New lamp for the lighthouse</h1><p data-main>It is smaller than a hand.</p><p data-main>The old one weighed more than a cow and had to be
wound up every four hours, day and night.</p><ul><li data-main>Range: 18 miles</li><li data-main>Power: 70 watts</li></ul><p data-main>Nobody misses it.</p></article>
<footer><p>Printed on paper made from old nets. The editors are not responsible for letters that are sent in by readers.</p></footer></body></html>""",
    """<html><body><h1 data-main>Notes on a walk</h1><p data-main>I left early.</p><p data-main>There was fog in the valley, and the first hour went by
without a single view, but with many sounds.</p><p data-main>Then it cleared.</p><p data-main>From the ridge one can see both seas.</p></body></html>""",
]
