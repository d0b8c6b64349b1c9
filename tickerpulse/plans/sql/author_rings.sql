-- uses: repeated_text_campaigns
WITH RECURSIVE members AS (
    SELECT DISTINCT author, (campaign_date, posts.final) AS campaign
    FROM scored_comments AS posts
    JOIN repeated_text_campaigns AS found ON found.final = posts.final AND campaign_date = created_est::DATE
    WHERE author IS NOT NULL
), links AS (
    SELECT DISTINCT a.author, b.author AS partner FROM members AS a JOIN members AS b USING (campaign)
), reach AS (
    SELECT author, author AS reached FROM links GROUP BY author HAVING author = min(partner)
    UNION
    SELECT partner, reached FROM reach JOIN links USING (author)
), ringed AS (
    SELECT * FROM members JOIN (SELECT author, min(reached) AS ring_id FROM reach GROUP BY author) USING (author)
)
SELECT author, ring_id, ring_size, count(*) AS campaigns, ring_campaigns
FROM ringed
JOIN (SELECT ring_id, count(DISTINCT author) AS ring_size, count(DISTINCT campaign) AS ring_campaigns
      FROM ringed GROUP BY ring_id) USING (ring_id)
GROUP BY ALL
