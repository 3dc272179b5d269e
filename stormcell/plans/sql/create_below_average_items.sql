SELECT id, name, dept, price, qoh, supplier FROM stock_item
WHERE price < (SELECT avg(price) FROM stock_item)
