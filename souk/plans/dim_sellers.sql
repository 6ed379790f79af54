SELECT * FROM sellers
