-- One subject per listed article.
SELECT article, min(subject) AS subject FROM product_directory GROUP BY article
