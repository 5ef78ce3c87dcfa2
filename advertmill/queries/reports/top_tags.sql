-- uses: skills_dashboard
SELECT label, adverts, measure AS share_pct, rank_no FROM skills_dashboard WHERE panel = 'skill'
